SELECT CAST(days_late AS INT) AS delay_days, count(*) AS review_count,
       avg(review_score) AS mean_score, avg(CAST(review_score <= 2 AS INT)) AS low_share,
       avg(has_review) AS comment_share
FROM fact_reviews JOIN merged_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY days_late
