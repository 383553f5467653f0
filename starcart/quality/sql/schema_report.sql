SELECT 'raw' AS layer, table_name, column_name, ordinal, 'string' AS data_type, row_count
FROM raw_columns
UNION ALL
SELECT 'processed', table_name, column_name, ordinal, data_type, row_count FROM processed_columns
UNION ALL
SELECT 'output', table_name, column_name, ordinal, data_type, row_count FROM star_columns
