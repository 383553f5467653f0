SELECT order_id, order_status, CAST(order_approved_at IS NOT NULL AS INT) AS is_approved,
       CAST(order_delivered_carrier_date IS NOT NULL AS INT) AS is_handed_over, is_delivered
FROM fact_orders
