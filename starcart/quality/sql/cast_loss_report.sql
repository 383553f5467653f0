WITH commonest AS (
    SELECT table_name, column_name, value AS commonest_lost
    FROM typed_cells WHERE is_unreadable
    GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name, data_type,
       count(cell.table_name) - count(value) AS raw_nulls,
       count(*) FILTER (is_unreadable) AS lost_values,
       count(value) FILTER (NOT is_unreadable) AS kept_values,
       count(*) FILTER (kind = 'int' AND NOT is_unreadable AND contains(value, '.')) AS cut_values,
       any_value(commonest_lost) AS commonest_lost
FROM export_columns
LEFT JOIN typed_cells AS cell USING (table_name, column_name)
LEFT JOIN commonest USING (table_name, column_name)
WHERE kind <> ''
GROUP BY table_name, column_name, data_type
