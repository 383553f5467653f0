SELECT grouping(purchase_month) = 0 AS by_month, grouping(customer_state) = 0 AS by_state,
       grouping(product_category_name) = 0 AS by_category,
       purchase_month, customer_state, product_category_name AS category,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0) AS revenue
FROM lines
LEFT JOIN merged_orders USING (order_id)
LEFT JOIN accounts USING (customer_id)
LEFT JOIN products USING (product_id)
GROUP BY CUBE (purchase_month, customer_state, product_category_name)
HAVING count(*) > 0
