SELECT DISTINCT table_name, row_count FROM raw_columns
