WITH RECURSIVE reached(account, other) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT account, there.customer_id
    FROM reached
    JOIN clean_customers AS here ON here.customer_id = other
    JOIN clean_customers AS there USING (customer_unique_id)
)
SELECT account AS customer_id, min(other) AS group_id, count(DISTINCT other) AS account_count,
       count(DISTINCT customer_unique_id) AS person_count
FROM reached JOIN clean_customers ON customer_id = other
GROUP BY account
