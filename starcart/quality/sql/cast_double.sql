SELECT table_name, column_name, value AS raw_value, count(*) AS row_count,
       read_double(value) AS typed_value
FROM raw_cells JOIN export_columns USING (table_name, column_name)
WHERE kind = 'double' AND value IS NOT NULL
GROUP BY table_name, column_name, value
