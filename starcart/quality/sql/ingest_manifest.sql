WITH entries AS (
    SELECT drop_name, unnest((SELECT list(DISTINCT table_name) FROM export_columns)) AS table_name
    FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS drop_name
          FROM landed_files WHERE contains(file_path, '/'))
),
measured AS (
    SELECT split_part(file_path, '/', 1) AS drop_name, table_name,
           CAST(len(header) AS INT) AS column_count, len(data) AS row_count,
           len(flatten([[field FOR field IN record[:len(header)] IF field <> '']
                        FOR record IN data])) AS value_count
    FROM parsed_files
)
SELECT drop_name, table_name,
       CASE WHEN row_count IS NULL THEN 'missing' WHEN row_count = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       column_count, row_count, column_count * row_count - value_count AS null_count
FROM entries LEFT JOIN measured USING (drop_name, table_name)
