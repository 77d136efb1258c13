SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b, count(*) AS shared_count,
       if(count(DISTINCT a.speed) > 1 AND count(DISTINCT b.speed) > 1, corr(a.speed, b.speed), NULL)
           AS correlation,
       avg(a.speed - b.speed) AS mean_difference
FROM weather a JOIN weather b
  ON a.ts = b.ts AND abs(a.lat - b.lat) <= 0.25 AND abs(a.lon - b.lon) <= 0.25
 AND (a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon))
WHERE a.speed IS NOT NULL AND b.speed IS NOT NULL
GROUP BY ALL HAVING count(*) >= 24
