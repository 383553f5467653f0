SELECT * REPLACE (order_id IS NOT NULL AS order_id),
       CAST(order_delivered_customer_date IS NOT NULL AS INT) AS is_delivered
FROM typed_orders
