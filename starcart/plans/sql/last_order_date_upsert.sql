SELECT rebuilt.*, stored.last_order_date AS previous_order_date
FROM (
    SELECT customer_id, max(order_purchase_timestamp) AS last_order_date
    FROM current_orders GROUP BY customer_id
) AS rebuilt
LEFT JOIN last_order_dates AS stored ON stored.customer_id IS NOT DISTINCT FROM rebuilt.customer_id
