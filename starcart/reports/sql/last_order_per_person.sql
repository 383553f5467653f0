SELECT customer_unique_id, count(*) AS order_count, count(DISTINCT customer_id) AS account_count,
       min(purchased) AS first_order_date, max(purchased) AS last_order_date,
       last(order_id ORDER BY purchased, order_id) AS last_order_id,
       last(gap ORDER BY purchased, order_id) AS last_gap_days, max(gap) AS longest_gap_days,
       DATE '2024-01-01' - CAST(max(purchased) AS DATE) > 180 AS is_lapsed
FROM (
    SELECT *, CAST(CAST(purchased AS DATE) - lag(CAST(purchased AS DATE)) OVER in_time AS INT) AS gap
    FROM person_orders
    WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY purchased, order_id)
)
GROUP BY customer_unique_id
