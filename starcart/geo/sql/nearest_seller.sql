WITH homes AS (
    SELECT zip_code_prefix, lat, lng, count(*) AS account_count
    FROM centres JOIN accounts ON customer_zip_code_prefix = zip_code_prefix GROUP BY ALL
),
trips AS (
    SELECT home.zip_code_prefix AS customer_zip_code_prefix, account_count,
           origin.zip_code_prefix AS origin_prefix, km_between(home, origin) AS km
    FROM homes AS home
    LEFT JOIN (FROM centres JOIN sellers ON seller_zip_code_prefix = zip_code_prefix) AS origin
        ON true
)
SELECT customer_zip_code_prefix, account_count,
       first(origin_prefix ORDER BY km, origin_prefix) AS seller_zip_code_prefix,
       min(km) AS distance_km, count(*) FILTER (km <= 50) AS sellers_within_50km
FROM trips GROUP BY customer_zip_code_prefix, account_count
