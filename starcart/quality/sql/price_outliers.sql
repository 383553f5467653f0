SELECT order_id, order_item_id, product_id, price, median_price
FROM lines
JOIN (SELECT product_id, median(price) AS median_price FROM lines WHERE price > 0 GROUP BY product_id)
    USING (product_id)
WHERE price > median_price * 3 OR price * 3 < median_price
