WITH cohorts AS (
    SELECT customer_unique_id, min(purchase_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM person_orders GROUP BY customer_unique_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchase_month) AS INT) AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons, cohort_size,
       active_persons / cohort_size AS retention
FROM person_orders JOIN cohorts USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
