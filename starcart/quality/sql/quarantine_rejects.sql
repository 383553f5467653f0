WITH keyed_cells AS (
    SELECT 'shop_customers' AS table_name, customer_id AS row_key, customer_id IS NULL AS row_dropped,
           'customer_id' AS column_name, customer_id AS value
    FROM shop_customers
    UNION ALL
    SELECT 'shop_sellers', seller_id, seller_id IS NULL, 'seller_id', seller_id FROM shop_sellers
    UNION ALL
    FROM (SELECT 'shop_geolocation', geolocation_zip_code_prefix,
                 read_double(geolocation_lat) IS NULL OR read_double(geolocation_lng) IS NULL,
                 geolocation_lat, geolocation_lng FROM shop_geolocation)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (geolocation_lat, geolocation_lng))
    UNION ALL
    FROM (SELECT 'shop_order_items' AS t, order_id AS k, order_id IS NULL AS d, * EXCLUDE (product_id, seller_id)
          FROM shop_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, k, d))))
    UNION ALL
    FROM (SELECT 'shop_order_payments' AS t, order_id AS k, order_id IS NULL AS d, *
          FROM shop_order_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, k, d))))
    UNION ALL
    FROM (SELECT 'shop_order_reviews' AS t, order_id AS k, order_id IS NULL AS d, *
          FROM shop_order_reviews)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, k, d))))
    UNION ALL
    FROM (SELECT 'shop_orders' AS t, order_id AS k, order_id IS NULL AS d, * FROM shop_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, k, d))))
    UNION ALL
    FROM (SELECT 'shop_products' AS t, product_id AS k, product_id IS NULL AS d, *
          FROM shop_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, k, d))))
)
SELECT table_name, row_key, column_name,
       CASE WHEN value IS NULL AND table_name = 'shop_geolocation' THEN 'missing_coordinate'
            WHEN value IS NULL
                 AND column_name IN ('customer_id', 'seller_id', 'order_id', 'product_id')
                 AND NOT (table_name = 'shop_orders' AND column_name = 'customer_id')
                 THEN 'missing_key'
            WHEN value IS NOT NULL AND CASE kind
                     WHEN 'int' THEN read_int(value) IS NULL
                     WHEN 'whole' THEN read_whole_int(value) IS NULL
                     WHEN 'double' THEN read_double(value) IS NULL
                     WHEN 'time' THEN read_time(value) IS NULL END
                 THEN 'unreadable' END AS reason,
       value AS raw_value, row_dropped
FROM keyed_cells JOIN export_columns USING (table_name, column_name)
WHERE reason IS NOT NULL
