WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM baskets JOIN products USING (product_id) WHERE product_category_name IS NOT NULL
),
total AS (SELECT count(DISTINCT order_id) FROM members),
-- Each frequent set, once per basket that holds it, grows by the basket's later categories.
held(order_id, categories, last_category, set_size) AS (
    SELECT DISTINCT order_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 0 FROM members
    UNION ALL
    SELECT order_id, concat_ws('|', categories, category), category, set_size + 1
    FROM held JOIN members USING (order_id)
    WHERE last_category IS NULL OR category > last_category
    QUALIFY count(*) OVER (PARTITION BY categories, category) * 1000 >= greatest(3000, (FROM total))
)
SELECT categories, set_size, count(*) AS order_count, count(*) / (FROM total) AS support
FROM held WHERE set_size > 0 GROUP BY categories, set_size
