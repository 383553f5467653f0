SELECT table_name, column_name, 'string' AS data_type, null_count, row_count,
       CAST(sum(null_count) OVER () AS BIGINT) AS total_nulls
FROM raw_columns WHERE null_count > 0
