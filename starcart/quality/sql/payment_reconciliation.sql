WITH due AS (
    SELECT order_id, CAST(sum(cents(price) + cents(freight_value)) AS BIGINT) AS due_cents
    FROM lines GROUP BY order_id
),
paid AS (
    SELECT order_id, CAST(sum(cents(payment_value)) AS BIGINT) AS paid_cents
    FROM payments GROUP BY order_id
)
SELECT order_id, due_cents, paid_cents, paid_cents - due_cents AS difference_cents,
       CASE WHEN due_cents IS NULL THEN 'no_lines' WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN paid_cents = due_cents THEN 'matched' WHEN paid_cents > due_cents THEN 'overpaid'
            ELSE 'underpaid' END AS outcome
FROM due FULL JOIN paid USING (order_id)
