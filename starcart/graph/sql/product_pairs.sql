WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS in_baskets FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.in_baskets AS orders_a, b.in_baskets AS orders_b, count(*) / a.in_baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.in_baskets * b.in_baskets)
           AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.in_baskets, b.in_baskets
HAVING count(*) >= 2
