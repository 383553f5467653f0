WITH
-- Every column of the export, and what its text stands for.
export_columns AS (
    SELECT table_name, CAST(ordinal AS INT) AS ordinal, split_part(spec, ' ', 1) AS column_name,
           split_part(spec, ' ', 2) AS kind,
           CASE kind WHEN '' THEN 'string' WHEN 'whole' THEN 'int'
                     WHEN 'time' THEN 'timestamp_ntz' ELSE kind END AS data_type
    FROM (
        SELECT table_name, unnest(specs) AS spec, generate_subscripts(specs, 1) AS ordinal
        FROM (VALUES
            ('shop_customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
                'customer_city', 'customer_state']),
            ('shop_geolocation', ['geolocation_zip_code_prefix', 'geolocation_lat double',
                'geolocation_lng double', 'geolocation_city', 'geolocation_state']),
            ('shop_order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id',
                'shipping_limit_date', 'price double', 'freight_value double']),
            ('shop_order_payments', ['order_id', 'payment_sequential int', 'payment_type',
                'payment_installments int', 'payment_value double']),
            ('shop_order_reviews', ['review_id', 'order_id', 'review_score whole',
                'review_comment_title', 'review_comment_message', 'review_creation_date time',
                'review_answer_timestamp time']),
            ('shop_orders', ['order_id', 'customer_id', 'order_status',
                'order_purchase_timestamp time', 'order_approved_at time',
                'order_delivered_carrier_date time', 'order_delivered_customer_date time',
                'order_estimated_delivery_date time']),
            ('shop_products', ['product_id', 'product_category_name', 'product_name_lenght int',
                'product_description_lenght int', 'product_photos_qty int',
                'product_weight_g double', 'product_length_cm double', 'product_height_cm double',
                'product_width_cm double']),
            ('shop_sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city',
                'seller_state']),
            ('category_translation', ['product_category_name', 'product_category_name_english'])
        ) AS export_tables(table_name, specs)
    )
),
raw_cells AS (
    SELECT 'shop_customers' AS table_name, * FROM cells(shop_customers)
    UNION ALL SELECT 'shop_geolocation', * FROM cells(shop_geolocation)
    UNION ALL SELECT 'shop_order_items', * FROM cells(shop_order_items)
    UNION ALL SELECT 'shop_order_payments', * FROM cells(shop_order_payments)
    UNION ALL SELECT 'shop_order_reviews', * FROM cells(shop_order_reviews)
    UNION ALL SELECT 'shop_orders', * FROM cells(shop_orders)
    UNION ALL SELECT 'shop_products', * FROM cells(shop_products)
    UNION ALL SELECT 'shop_sellers', * FROM cells(shop_sellers)
    UNION ALL SELECT 'category_translation', * FROM cells(category_translation)
),
raw_columns AS (
    SELECT table_name, column_name, ordinal, count(cell.table_name) AS row_count,
           row_count - count(value) AS null_count,
           CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS char_count
    FROM export_columns LEFT JOIN raw_cells AS cell USING (table_name, column_name)
    GROUP BY table_name, column_name, ordinal
),
typed_cells AS (
    SELECT table_name, column_name, value,
           CASE kind WHEN 'int' THEN read_int(value) WHEN 'whole' THEN read_whole_int(value)
                     WHEN 'double' THEN read_double(value) END AS number,
           value IS NOT NULL AND number IS NULL
               AND (kind <> 'time' OR read_time(value) IS NULL) AS is_unreadable
    FROM raw_cells JOIN export_columns USING (table_name, column_name)
    WHERE kind <> ''
),

-- The processed layer.
typed_orders AS (
    SELECT order_id, customer_id, order_status,
           read_time(order_purchase_timestamp) AS order_purchase_timestamp,
           read_time(order_approved_at) AS order_approved_at,
           read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
           read_time(order_delivered_customer_date) AS order_delivered_customer_date,
           read_time(order_estimated_delivery_date) AS order_estimated_delivery_date
    FROM shop_orders
),
clean_orders AS (FROM typed_orders WHERE order_id IS NOT NULL),
clean_order_items AS (
    SELECT * REPLACE (read_double(price) AS price, read_double(freight_value) AS freight_value)
    FROM shop_order_items WHERE order_id IS NOT NULL
),
clean_order_payments AS (
    SELECT * REPLACE (read_int(payment_sequential) AS payment_sequential,
                      read_int(payment_installments) AS payment_installments,
                      read_double(payment_value) AS payment_value)
    FROM shop_order_payments WHERE order_id IS NOT NULL
),
clean_order_reviews AS (
    SELECT * REPLACE (read_whole_int(review_score) AS review_score,
                      read_time(review_creation_date) AS review_creation_date,
                      read_time(review_answer_timestamp) AS review_answer_timestamp)
    FROM shop_order_reviews WHERE order_id IS NOT NULL
),
clean_customers AS (FROM shop_customers WHERE customer_id IS NOT NULL),
clean_sellers AS (FROM shop_sellers WHERE seller_id IS NOT NULL),
clean_products AS (
    SELECT * REPLACE (read_int(product_name_lenght) AS product_name_lenght,
                      read_int(product_description_lenght) AS product_description_lenght,
                      read_int(product_photos_qty) AS product_photos_qty,
                      read_double(product_weight_g) AS product_weight_g,
                      read_double(product_length_cm) AS product_length_cm,
                      read_double(product_height_cm) AS product_height_cm,
                      read_double(product_width_cm) AS product_width_cm)
    FROM shop_products WHERE product_id IS NOT NULL
),
clean_geolocation AS (
    FROM (SELECT * REPLACE (read_double(geolocation_lat) AS geolocation_lat,
                            read_double(geolocation_lng) AS geolocation_lng)
          FROM shop_geolocation)
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
),
last_order_dates AS (
    SELECT customer_id, max(order_purchase_timestamp) AS last_order_date
    FROM clean_orders GROUP BY customer_id
),

-- The star. Tables without a flag equal their processed tables.
fact_orders AS (
    SELECT *, CAST(order_delivered_customer_date IS NOT NULL AS INT) AS is_delivered
    FROM clean_orders
),
fact_reviews AS (
    SELECT review_id, order_id, CAST(review_comment_message IS NOT NULL AS INT) AS has_review,
           * EXCLUDE (review_id, order_id)
    FROM clean_order_reviews
),
star_tables(table_name, source_table, processed_table) AS (
    VALUES ('fact_orders', 'shop_orders', 'shop_orders'),
           ('fact_order_items', 'shop_order_items', 'shop_order_items'),
           ('fact_payments', 'shop_order_payments', 'shop_order_payments'),
           ('fact_reviews', 'shop_order_reviews', 'shop_order_reviews'),
           ('dim_customers', 'shop_customers', 'shop_customers'),
           ('dim_products', 'shop_products', 'shop_products'),
           ('dim_sellers', 'shop_sellers', 'shop_sellers'),
           ('dim_geolocation', 'shop_geolocation', 'shop_geolocation'),
           ('dim_last_order_date', 'shop_orders', 'last_order_date')
),
star_schema AS (
    SELECT star.table_name, column_name,
           ordinal + CAST(star.table_name = 'fact_reviews' AND ordinal > 2 AS INT) AS ordinal,
           data_type
    FROM star_tables AS star JOIN export_columns AS raw ON raw.table_name = star.processed_table
    UNION ALL VALUES ('fact_orders', 'is_delivered', 9, 'int'),
                     ('fact_reviews', 'has_review', 3, 'int'),
                     ('dim_last_order_date', 'customer_id', 1, 'string'),
                     ('dim_last_order_date', 'last_order_date', 2, 'timestamp_ntz')
),
star_cells AS (
    SELECT 'fact_orders' AS table_name, * FROM cells(fact_orders)
    UNION ALL SELECT 'fact_order_items', * FROM cells(clean_order_items)
    UNION ALL SELECT 'fact_payments', * FROM cells(clean_order_payments)
    UNION ALL SELECT 'fact_reviews', * FROM cells(fact_reviews)
    UNION ALL SELECT 'dim_customers', * FROM cells(clean_customers)
    UNION ALL SELECT 'dim_products', * FROM cells(clean_products)
    UNION ALL SELECT 'dim_sellers', * FROM cells(clean_sellers)
    UNION ALL SELECT 'dim_geolocation', * FROM cells(clean_geolocation)
    UNION ALL SELECT 'dim_last_order_date', * FROM cells(last_order_dates)
),
star_columns AS (
    SELECT table_name, column_name, ordinal, data_type, count(cell.table_name) AS row_count,
           row_count - count(value) AS null_count,
           count(*) FILTER (data_type = 'double' AND NOT isfinite(TRY_CAST(value AS DOUBLE)))
               AS non_finite_count,
           count(*) FILTER (value = '1') AS ones,
           CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS char_count
    FROM star_schema LEFT JOIN star_cells AS cell USING (table_name, column_name)
    GROUP BY table_name, column_name, ordinal, data_type
),
processed_columns AS (
    SELECT processed_table AS table_name, column_name,
           CAST(rank() OVER (PARTITION BY processed_table ORDER BY ordinal) AS INT) AS ordinal,
           data_type, row_count, null_count
    FROM star_columns JOIN star_tables USING (table_name)
    WHERE column_name NOT IN ('is_delivered', 'has_review')
    UNION ALL
    SELECT table_name, column_name, ordinal, 'string', row_count, null_count
    FROM raw_columns WHERE table_name = 'category_translation'
),

-- What reports see: finite values, and one row per order, account, product and seller.
lines AS (
    SELECT * REPLACE (finite(price) AS price, finite(freight_value) AS freight_value)
    FROM clean_order_items
),
payments AS (SELECT * REPLACE (finite(payment_value) AS payment_value) FROM clean_order_payments),
merged_orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status,
           min(order_purchase_timestamp) AS purchased, min(order_approved_at) AS approved,
           min(order_delivered_carrier_date) AS handed_over,
           min(order_delivered_customer_date) AS delivered,
           min(order_estimated_delivery_date) AS promised,
           CAST(date_trunc('month', purchased) AS DATE) AS purchase_month,
           CAST(delivered AS DATE) - CAST(promised AS DATE) AS days_late,
           (epoch_us(delivered) - epoch_us(purchased)) / 86400e6 AS delivery_days
    FROM clean_orders GROUP BY order_id
),
accounts AS (
    SELECT customer_id, min(COLUMNS(* EXCLUDE customer_id)) FROM clean_customers GROUP BY ALL
),
sellers AS (SELECT seller_id, min(COLUMNS(* EXCLUDE seller_id)) FROM clean_sellers GROUP BY ALL),
products AS (
    SELECT product_id, min(product_category_name) AS product_category_name,
           min(finite(product_weight_g)) AS product_weight_g,
           min(finite(product_length_cm)) * min(finite(product_height_cm))
               * min(finite(product_width_cm)) AS volume_cm3
    FROM clean_products GROUP BY product_id
),
person_orders AS (
    FROM merged_orders JOIN accounts USING (customer_id)
    WHERE purchased IS NOT NULL AND customer_unique_id IS NOT NULL
),
baskets AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,
           geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
    FROM clean_geolocation
    WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180
),
centres AS (
    SELECT zip_code_prefix, median(lat) AS lat, median(lng) AS lng
    FROM points WHERE zip_code_prefix IS NOT NULL GROUP BY zip_code_prefix
),
shipped_lines AS (
    SELECT lines.*, km_between(origin, home) AS distance_km
    FROM lines
    LEFT JOIN merged_orders USING (order_id)
    LEFT JOIN accounts USING (customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN centres AS origin ON origin.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN centres AS home ON home.zip_code_prefix = customer_zip_code_prefix
),

-- The feed of order changes.
keyed_updates AS (SELECT DISTINCT * FROM order_updates WHERE order_id IS NOT NULL),
latest_updates AS (
    SELECT *, CAST(order_delivered_customer_date IS NOT NULL AS INT) AS is_delivered
    FROM (
        SELECT * REPLACE (
            read_time(order_purchase_timestamp) AS order_purchase_timestamp,
            read_time(order_approved_at) AS order_approved_at,
            read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
            read_time(order_delivered_customer_date) AS order_delivered_customer_date,
            read_time(order_estimated_delivery_date) AS order_estimated_delivery_date)
        FROM keyed_updates
    )
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
current_orders AS (
    FROM fact_orders ANTI JOIN latest_updates USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, changed_at, received_at, is_deleted)
    FROM latest_updates WHERE NOT is_deleted
),

-- Landed export files, each as a list of records, which are lists of fields.
parsed_files AS (
    SELECT file_path, table_name, coalesce(records[1], []) AS header, records[2:] AS data
    FROM (
        SELECT file_path,
               regexp_extract(file_path, '^[^/]*/(?:(shop_\w+)_dataset|category_translation)[.]csv$', 1)
                   AS shop_table,
               CASE WHEN regexp_full_match(file_path, '[^/]*/category_translation[.]csv')
                    THEN 'category_translation' ELSE shop_table END AS table_name,
               [
                   [
                       CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                       FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
                   ]
                   FOR record IN regexp_extract_all(
                       ltrim(file_text, chr(65279)),
                       '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\r\n]*))*')
                   IF record <> ''
               ] AS records
        FROM landed_files
    )
    WHERE table_name IN (SELECT table_name FROM export_columns)
)
