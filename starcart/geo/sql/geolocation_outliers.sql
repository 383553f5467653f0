SELECT zip_code_prefix, point.lat, point.lng, count(*) AS row_count,
       max(km_between(point, centre)) AS distance_km
FROM points AS point JOIN centres AS centre USING (zip_code_prefix)
GROUP BY zip_code_prefix, point.lat, point.lng
HAVING distance_km > 100
