SELECT product_category_name AS category, product_category_name_english AS category_english,
       CAST(row_number() OVER (PARTITION BY product_category_name
                               ORDER BY sum(cents(price)) DESC, product_id) AS INT) AS position,
       product_id, count(*) AS line_count, CAST(sum(cents(price)) AS BIGINT) AS revenue_cents
FROM lines
JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name, product_category_name_english, product_id
QUALIFY position <= 10
