SELECT table_name, column_name, value AS raw_value, count(*) AS row_count,
       read_whole_int(value) AS typed_value
FROM raw_cells JOIN export_columns USING (table_name, column_name)
WHERE kind = 'whole' AND value IS NOT NULL
GROUP BY table_name, column_name, value
