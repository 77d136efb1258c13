SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY mean_speed DESC, lat, lon)::INT AS place,
       lat, lon, mean_speed, value_count
FROM (SELECT lat, lon, avg(speed) AS mean_speed, count(speed) AS value_count
    FROM weather GROUP BY ALL)
JOIN areas ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
WHERE value_count >= 24
QUALIFY place <= 5
