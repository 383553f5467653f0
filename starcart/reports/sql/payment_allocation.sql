WITH paid AS (
    SELECT order_id, payment_type, sum(cents(payment_value)) AS total FROM payments GROUP BY ALL
),
dues AS (
    SELECT order_id, seller_id, sum(cents(price) + cents(freight_value)) AS due
    FROM lines GROUP BY ALL
),
weighted AS (
    SELECT *, CASE WHEN max(due) OVER own > 0 THEN greatest(due, 0) ELSE 1 END AS weight
    FROM paid LEFT JOIN dues USING (order_id)
    WINDOW own AS (PARTITION BY order_id, payment_type)
),
shares AS (
    SELECT *, (total * weight % weights + weights) % weights AS remainder,
           (total * weight - remainder) // weights AS rounded_down
    FROM (SELECT *, sum(weight) OVER (PARTITION BY order_id, payment_type) AS weights FROM weighted)
)
SELECT order_id, payment_type, seller_id, CAST(coalesce(due, 0) AS BIGINT) AS due_cents,
       CAST(rounded_down + CAST(
           row_number() OVER (payment ORDER BY remainder DESC, seller_id NULLS FIRST)
           <= total - sum(rounded_down) OVER payment AS INT) AS BIGINT) AS allocated_cents
FROM shares
WINDOW payment AS (PARTITION BY order_id, payment_type)
