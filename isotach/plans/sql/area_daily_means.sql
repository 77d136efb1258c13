SELECT area_id, ts::DATE AS obs_date, count(*) AS row_count,
       count(DISTINCT (lat, lon)) AS point_count,
       sum(temp * weight) / sum(weight) FILTER (temp IS NOT NULL) AS mean_temp,
       sum(speed * weight) / sum(weight) FILTER (speed IS NOT NULL) AS mean_speed
FROM (SELECT *, cos(radians(lat)) AS weight FROM weather)
JOIN areas ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
GROUP BY ALL
