WITH sales AS (
    SELECT seller_id, CAST(purchased AS DATE) AS sold_on, customer_id, cents(price) AS amount
    FROM lines JOIN merged_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND purchased IS NOT NULL
)
SELECT seller_id, purchase_date,
       CAST(sum(amount) FILTER (sold_on = purchase_date) AS BIGINT) AS day_cents,
       CAST(sum(amount) AS BIGINT) AS window_cents, count(DISTINCT customer_id) AS window_customers
FROM (SELECT DISTINCT seller_id, sold_on AS purchase_date FROM sales)
JOIN sales USING (seller_id)
WHERE sold_on BETWEEN purchase_date - 29 AND purchase_date
GROUP BY seller_id, purchase_date
