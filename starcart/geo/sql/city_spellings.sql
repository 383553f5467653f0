WITH spellings AS (
    SELECT upper(state) AS state, city,
           trim(regexp_replace(lower(strip_accents(city)), '[[:space:]]+', ' ', 'g'), ' ') AS city_key,
           count(*) AS row_count
    FROM (
        SELECT customer_state AS state, customer_city AS city FROM shop_customers
        UNION ALL SELECT seller_state, seller_city FROM shop_sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM shop_geolocation
    )
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
)
SELECT *, first(city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, city)
              AS standard_city
FROM spellings
