WITH keyed_rows AS (
    SELECT 'shop_customers' AS table_name, [customer_id] AS key, [*COLUMNS(*)] AS whole
    FROM shop_customers
    UNION ALL
    SELECT 'shop_geolocation', [geolocation_zip_code_prefix], [*COLUMNS(*)] FROM shop_geolocation
    UNION ALL
    SELECT 'shop_order_items', [order_id, order_item_id], [*COLUMNS(*)] FROM shop_order_items
    UNION ALL
    SELECT 'shop_order_payments', [order_id, payment_sequential], [*COLUMNS(*)]
    FROM shop_order_payments
    UNION ALL SELECT 'shop_order_reviews', [review_id], [*COLUMNS(*)] FROM shop_order_reviews
    UNION ALL SELECT 'shop_orders', [order_id], [*COLUMNS(*)] FROM shop_orders
    UNION ALL SELECT 'shop_products', [product_id], [*COLUMNS(*)] FROM shop_products
    UNION ALL SELECT 'shop_sellers', [seller_id], [*COLUMNS(*)] FROM shop_sellers
),
per_key AS (
    SELECT table_name, list_count(key) = len(key) AS has_key, count(*) AS key_rows,
           count(DISTINCT whole) AS variants
    FROM keyed_rows GROUP BY table_name, key
)
SELECT table_name,
       CAST(coalesce(sum(key_rows), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(key_rows) FILTER (NOT has_key), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (has_key) AS distinct_keys,
       count(*) FILTER (has_key AND key_rows > 1) AS repeated_keys,
       count(*) FILTER (has_key AND variants > 1) AS conflicting_keys,
       CAST(coalesce(sum(key_rows - variants) FILTER (has_key), 0) AS BIGINT) AS surplus_copies,
       coalesce(max(key_rows) FILTER (has_key), 0) AS max_rows_per_key
FROM (SELECT DISTINCT table_name FROM export_columns WHERE table_name LIKE 'shop%')
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
