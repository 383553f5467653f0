SELECT zip_code_prefix, count(*) AS row_count, count(DISTINCT (lat, lng)) AS distinct_points,
       median(lat) AS lat, median(lng) AS lng,
       any_value(city ORDER BY city_rows DESC, city) AS city,
       any_value(state ORDER BY state_rows DESC, state) AS state
FROM (
    SELECT *, count(*) OVER (PARTITION BY zip_code_prefix, city) AS city_rows,
           count(*) OVER (PARTITION BY zip_code_prefix, state) AS state_rows
    FROM points WHERE zip_code_prefix IS NOT NULL
)
GROUP BY zip_code_prefix
