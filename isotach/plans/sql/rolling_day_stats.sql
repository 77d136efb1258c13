SELECT a.ts, a.lat, a.lon, count(b.speed) AS value_count, avg(b.speed) AS mean_speed,
       max(b.speed)::FLOAT AS max_speed,
       max(a.pressure - b.pressure) FILTER (b.ts = a.ts - INTERVAL 3 HOUR) AS pressure_change
FROM weather a JOIN weather b
  ON a.lat = b.lat AND a.lon = b.lon AND b.ts > a.ts - INTERVAL 24 HOUR AND b.ts <= a.ts
GROUP BY ALL
