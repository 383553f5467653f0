WITH finite_products AS (
    SELECT * REPLACE (finite(product_weight_g) AS product_weight_g,
                      finite(product_length_cm) AS product_length_cm,
                      finite(product_height_cm) AS product_height_cm,
                      finite(product_width_cm) AS product_width_cm)
    FROM clean_products
),
value_counts AS (
    SELECT 'customer' AS dimension, * FROM (
        UNPIVOT (SELECT customer_id AS member_id, count(DISTINCT COLUMNS(*)) FROM clean_customers
                 GROUP BY 1) ON * EXCLUDE member_id)
    UNION ALL SELECT 'product', * FROM (
        UNPIVOT (SELECT product_id AS member_id, count(DISTINCT COLUMNS(*)) FROM finite_products
                 GROUP BY 1) ON * EXCLUDE member_id)
    UNION ALL SELECT 'seller', * FROM (
        UNPIVOT (SELECT seller_id AS member_id, count(DISTINCT COLUMNS(*)) FROM clean_sellers
                 GROUP BY 1) ON * EXCLUDE member_id)
),
conflicts AS (
    SELECT dimension, member_id, string_agg(name, ',' ORDER BY ordinal) AS names
    FROM value_counts
    JOIN export_columns ON column_name = name AND table_name = 'shop_' || dimension || 's'
    WHERE value > 1 GROUP BY ALL
),
members AS (
    SELECT dimension, member_id, CAST(sum(own) AS BIGINT) AS source_rows
    FROM (SELECT 'customer' AS dimension, customer_id AS member_id, 1 AS own FROM clean_customers
          UNION ALL SELECT 'customer', customer_id, 0 FROM clean_orders
          UNION ALL SELECT 'product', product_id, 1 FROM clean_products
          UNION ALL SELECT 'product', product_id, 0 FROM lines
          UNION ALL SELECT 'seller', seller_id, 1 FROM clean_sellers
          UNION ALL SELECT 'seller', seller_id, 0 FROM lines)
    WHERE member_id IS NOT NULL GROUP BY ALL
),
details AS (
    SELECT 'customer' AS dimension, customer_id AS member_id,
           customer_zip_code_prefix AS zip_code_prefix, NULL AS category
    FROM accounts
    UNION ALL SELECT 'product', product_id, NULL, product_category_name FROM products
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, NULL FROM sellers
)
SELECT dimension, member_id, source_rows, coalesce(names, '') AS conflicting_columns,
       zip_code_prefix, lat, lng, category, product_category_name_english AS category_english
FROM members
LEFT JOIN conflicts USING (dimension, member_id)
LEFT JOIN details USING (dimension, member_id)
LEFT JOIN centres USING (zip_code_prefix)
LEFT JOIN category_translation ON product_category_name = category
