WITH parents AS (
    SELECT 'shop_orders' AS parent_table, order_id AS value FROM clean_orders
    UNION SELECT 'shop_customers', customer_id FROM clean_customers
    UNION SELECT 'shop_products', product_id FROM clean_products
    UNION SELECT 'shop_sellers', seller_id FROM clean_sellers
    UNION SELECT 'shop_geolocation', geolocation_zip_code_prefix FROM clean_geolocation
    UNION SELECT 'category_translation', product_category_name FROM category_translation
),
children(child_table, child_column, parent_table, raw_value) AS (
    SELECT 'shop_order_items', 'order_id', 'shop_orders', order_id FROM clean_order_items
    UNION ALL SELECT 'shop_order_payments', 'order_id', 'shop_orders', order_id
    FROM clean_order_payments
    UNION ALL SELECT 'shop_order_reviews', 'order_id', 'shop_orders', order_id
    FROM clean_order_reviews
    UNION ALL SELECT 'shop_orders', 'customer_id', 'shop_customers', customer_id FROM clean_orders
    UNION ALL SELECT 'shop_order_items', 'product_id', 'shop_products', product_id
    FROM clean_order_items
    UNION ALL SELECT 'shop_order_items', 'seller_id', 'shop_sellers', seller_id
    FROM clean_order_items
    UNION ALL SELECT 'shop_customers', 'customer_zip_code_prefix', 'shop_geolocation',
                     customer_zip_code_prefix FROM clean_customers
    UNION ALL SELECT 'shop_sellers', 'seller_zip_code_prefix', 'shop_geolocation',
                     seller_zip_code_prefix FROM clean_sellers
    UNION ALL SELECT 'shop_products', 'product_category_name', 'category_translation',
                     product_category_name FROM clean_products
),
orphans AS (
    SELECT children.*,
           lower(regexp_replace(raw_value, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS plain,
           CASE WHEN child_column LIKE '%zip%' AND regexp_full_match(plain, '[0-9]{1,4}')
                THEN lpad(plain, 5, '0') ELSE plain END AS repaired_value
    FROM children
    ANTI JOIN parents ON parents.parent_table = children.parent_table AND value = raw_value
)
SELECT child_table, child_column, raw_value, repaired_value, count(*) AS row_count
FROM orphans
SEMI JOIN parents ON parents.parent_table = orphans.parent_table AND value = repaired_value
GROUP BY ALL
