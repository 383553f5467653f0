WITH shipments AS (
    SELECT seller_id, order_id, count(*) AS units, sum(price) AS goods,
           min(read_time(shipping_limit_date)) AS deadline
    FROM lines WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id
),
scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM fact_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id
)
SELECT seller_id, CAST(sum(units) AS BIGINT) AS line_count, coalesce(sum(goods), 0) AS revenue,
       count(*) AS order_count, count(*) FILTER (handed_over > deadline) AS late_handovers,
       count(*) FILTER (days_late > 0) AS late_deliveries, avg(score) AS mean_score
FROM shipments LEFT JOIN merged_orders USING (order_id) LEFT JOIN scores USING (order_id)
GROUP BY seller_id
