WITH links(child_table, child_column, parent_table) AS (
    VALUES ('shop_order_items', 'order_id', 'shop_orders'),
           ('shop_order_payments', 'order_id', 'shop_orders'),
           ('shop_order_reviews', 'order_id', 'shop_orders'),
           ('shop_orders', 'customer_id', 'shop_customers'),
           ('shop_order_items', 'product_id', 'shop_products'),
           ('shop_order_items', 'seller_id', 'shop_sellers'),
           ('shop_customers', 'customer_zip_code_prefix', 'shop_geolocation'),
           ('shop_sellers', 'seller_zip_code_prefix', 'shop_geolocation'),
           ('shop_products', 'product_category_name', 'category_translation')
),
parents AS (
    SELECT parent_table, value, count(*) AS matches
    FROM (
        SELECT 'shop_orders' AS parent_table, order_id AS value FROM clean_orders
        UNION ALL SELECT 'shop_customers', customer_id FROM clean_customers
        UNION ALL SELECT 'shop_products', product_id FROM clean_products
        UNION ALL SELECT 'shop_sellers', seller_id FROM clean_sellers
        UNION ALL SELECT 'shop_geolocation', geolocation_zip_code_prefix FROM clean_geolocation
        UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
    )
    GROUP BY parent_table, value
),
children AS (
    SELECT processed_table AS child_table, column_name AS child_column, value
    FROM star_cells JOIN star_tables USING (table_name)
)
SELECT child_table, child_column, parent_table,
       count(children.child_table) AS child_rows,
       count(children.child_table) - count(value) AS null_links,
       count(value) FILTER (matches IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (matches IS NULL) AS orphan_values,
       CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows
FROM links
LEFT JOIN children USING (child_table, child_column)
LEFT JOIN parents USING (parent_table, value)
GROUP BY child_table, child_column, parent_table
