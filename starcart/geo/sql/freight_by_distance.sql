SELECT CAST(floor(distance_km / 100) * 100 AS INT) AS band_km, count(*) AS line_count,
       avg(distance_km) AS mean_km, avg(freight_value) AS mean_freight, avg(price) AS mean_price
FROM shipped_lines GROUP BY band_km
