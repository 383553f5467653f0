WITH landed AS (
    SELECT file_path,
           [nullif(record[list_position(header, name)], '')
            FOR name IN ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                         'order_approved_at', 'order_delivered_carrier_date',
                         'order_delivered_customer_date', 'order_estimated_delivery_date']] AS texts
    FROM (SELECT file_path, header, unnest(data) AS record
          FROM parsed_files WHERE table_name = 'shop_orders')
),
exported AS (
    SELECT [nullif(text, '') FOR text IN raw] AS texts
    FROM (SELECT list_value(*COLUMNS(*)) AS raw FROM shop_orders)
),
judged AS (
    SELECT file_path,
           CASE WHEN texts[1] IS NULL THEN 'keyless'
                WHEN EXISTS (FROM exported WHERE exported.texts IS NOT DISTINCT FROM landed.texts)
                    THEN 'known'
                WHEN EXISTS (FROM exported WHERE exported.texts[1] = landed.texts[1]) THEN 'changed'
                ELSE 'new' END AS verdict
    FROM landed
)
SELECT file_path,
       count(*) FILTER (verdict = 'known') AS known_records,
       count(*) FILTER (verdict = 'changed') AS changed_records,
       count(*) FILTER (verdict = 'new') AS new_records,
       count(*) FILTER (verdict = 'keyless') AS keyless_records
FROM judged GROUP BY file_path
