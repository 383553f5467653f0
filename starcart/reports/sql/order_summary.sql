SELECT order_id, customer_id, order_status, purchased AS order_purchase_timestamp,
       goods.*, paid.*, reviewed.*
FROM merged_orders AS o,
LATERAL (SELECT count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
                sum(price) AS goods_value, sum(freight_value) AS freight_value
         FROM lines WHERE lines.order_id = o.order_id) AS goods,
LATERAL (SELECT count(*) AS payment_count, sum(payment_value) AS paid_value
         FROM payments WHERE payments.order_id = o.order_id) AS paid,
LATERAL (SELECT count(*) AS review_count,
                avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS mean_score
         FROM fact_reviews WHERE fact_reviews.order_id = o.order_id) AS reviewed
