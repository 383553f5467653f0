SELECT seller_state, customer_state, count(*) AS order_count, avg(delivery_days) AS mean_days,
       quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days,
       count(*) FILTER (days_late > 0) AS late_orders
FROM (SELECT DISTINCT order_id, seller_state FROM lines JOIN sellers USING (seller_id))
JOIN merged_orders USING (order_id)
JOIN accounts USING (customer_id)
WHERE delivered >= purchased AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
