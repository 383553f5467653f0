SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (backlog_date > CAST(promised AS DATE)) AS overdue_orders,
       CAST(max(backlog_date - CAST(purchased AS DATE)) AS INT) AS oldest_days
FROM merged_orders
LEFT JOIN accounts USING (customer_id)
JOIN (SELECT CAST(range AS DATE) AS backlog_date
      FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 DAY))
  ON backlog_date >= CAST(purchased AS DATE)
 AND backlog_date < coalesce(CAST(delivered AS DATE), DATE '9999-12-31')
WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
GROUP BY backlog_date, customer_state
