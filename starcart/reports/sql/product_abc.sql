WITH ranked AS (
    SELECT product_id, CAST(sum(cents(price)) AS BIGINT) AS revenue_cents,
           row_number() OVER best_first AS position,
           sum(revenue_cents) OVER best_first AS cumulative, sum(revenue_cents) OVER () AS total
    FROM lines WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING revenue_cents > 0
    WINDOW best_first AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, position, cumulative / total AS cumulative_share,
       CASE WHEN (cumulative - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (cumulative - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
