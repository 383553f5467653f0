WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH))
                AS DATE) AS purchase_month
    FROM merged_orders
),
months AS (
    SELECT purchase_month, count(DISTINCT o.order_id) AS order_count,
           count(lines.order_id) AS line_count, coalesce(sum(price), 0) AS revenue,
           coalesce(sum(freight_value), 0) AS freight
    FROM calendar LEFT JOIN merged_orders AS o USING (purchase_month) LEFT JOIN lines USING (order_id)
    GROUP BY purchase_month
)
SELECT *, sum(revenue) OVER (ORDER BY purchase_month) AS running_revenue,
       revenue / nullif(lag(revenue) OVER (ORDER BY purchase_month), 0) AS ratio_to_previous
FROM months
