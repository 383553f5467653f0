SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       purchased AS order_purchase_timestamp,
       CASE WHEN o.order_id IS NOT NULL THEN CAST(delivered IS NOT NULL AS INT) END AS is_delivered,
       customer_unique_id, customer_state, product_category_name, product_weight_g,
       product_category_name_english, seller_state
FROM lines
LEFT JOIN merged_orders AS o USING (order_id)
LEFT JOIN accounts USING (customer_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN sellers USING (seller_id)
