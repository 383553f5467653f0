SELECT table_name, column_name,
       count(cell.table_name) - count(number) AS missing_count,
       count(number) - count(x) AS non_finite_count,
       count(x) AS value_count, count(DISTINCT x) AS distinct_count,
       count(*) FILTER (x = 0) AS zero_count, count(*) FILTER (x < 0) AS negative_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
       stddev_pop(x) AS stddev_value, median(x) AS median_value
FROM export_columns
LEFT JOIN (SELECT *, finite(number) AS x FROM typed_cells) AS cell USING (table_name, column_name)
WHERE kind IN ('int', 'whole', 'double')
GROUP BY table_name, column_name
