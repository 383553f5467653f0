SELECT CAST(sum(null_count) AS BIGINT) AS total_nulls, sum(null_count) > 0 AS has_nulls
FROM raw_columns
