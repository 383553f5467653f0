WITH persons AS (
    SELECT customer_unique_id,
           CAST(DATE '2024-01-01' - CAST(max(purchased) AS DATE) AS INT) AS recency_days,
           count(DISTINCT order_id) AS order_count,
           CAST(sum(cents(payment_value)) AS BIGINT) AS paid_cents
    FROM person_orders LEFT JOIN payments USING (order_id)
    GROUP BY customer_unique_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
           AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER () AS INT) AS m_score
FROM persons
