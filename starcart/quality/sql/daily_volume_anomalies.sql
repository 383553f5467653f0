WITH busy_days AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders,
           count(*) AS rows
    FROM clean_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY day
),
days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS purchase_date
    FROM busy_days
),
usual AS (
    SELECT purchase_date, median(orders) AS expected_orders, median(rows) AS expected_rows
    FROM (SELECT *, purchase_date - unnest([7, 14, 21, 28]) AS day FROM days)
    JOIN busy_days USING (day)
    GROUP BY purchase_date HAVING count(*) > 2
),
compared AS (
    SELECT purchase_date, coalesce(orders, 0) AS order_count, coalesce(rows, 0) AS row_count,
           expected_orders, expected_rows,
           2 * (sqrt(order_count) - sqrt(expected_orders)) AS in_orders,
           2 * (sqrt(row_count) - sqrt(expected_rows)) AS in_rows
    FROM days LEFT JOIN busy_days ON day = purchase_date LEFT JOIN usual USING (purchase_date)
    WHERE rows IS NOT NULL OR expected_rows IS NOT NULL
)
SELECT * EXCLUDE (in_orders, in_rows),
       CASE WHEN abs(in_rows) > abs(in_orders) THEN in_rows ELSE in_orders END AS deviation,
       CASE WHEN deviation < -4 THEN 'low' WHEN deviation > 4 THEN 'high'
            WHEN deviation IS NOT NULL THEN 'normal' END AS verdict
FROM compared
