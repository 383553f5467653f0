SELECT order_id, review_id, has_review, review_score, review_comment_message,
       review_answer_timestamp, count(*) OVER (PARTITION BY order_id) AS review_rows
FROM fact_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
             review_id DESC NULLS LAST, review_score DESC NULLS LAST,
             review_comment_message DESC NULLS LAST) = 1
