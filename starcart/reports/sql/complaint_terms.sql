WITH messages AS (
    SELECT review_score <= 2 AS is_low, lower(nfc_normalize(review_comment_message)) AS message
    FROM fact_reviews WHERE has_review = 1 AND review_score IN (1, 2, 4, 5)
)
SELECT term, count(*) FILTER (is_low) AS low_messages,
       count(*) FILTER (NOT is_low) AS high_messages,
       ((low_messages + 1) / (SELECT count(*) + 2 FROM messages WHERE is_low))
           / ((high_messages + 1) / (SELECT count(*) + 2 FROM messages WHERE NOT is_low))
           AS complaint_lift
FROM (SELECT is_low, unnest(list_distinct(regexp_extract_all(message, '\p{L}+'))) AS term
      FROM messages)
GROUP BY term HAVING count(*) >= 5
