WITH schemas AS (
    SELECT table_name, list(column_name ORDER BY ordinal) AS expected
    FROM export_columns GROUP BY table_name
),
compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(header, name)] AS missing,
           [name FOR name IN header IF NOT list_contains(expected, name)] AS extra
    FROM parsed_files JOIN schemas USING (table_name)
)
SELECT file_path, table_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       header = expected AS same_layout, len(missing) = 0 AS accepted
FROM compared
