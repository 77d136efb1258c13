SELECT a.ts, a.lat, a.lon, a.temp::FLOAT AS temp, count(*)::INT AS neighbour_count,
       median(b.temp) AS neighbour_median
FROM weather a JOIN weather b
  ON a.ts = b.ts AND abs(a.lat - b.lat) IN (0, 0.125) AND abs(a.lon - b.lon) IN (0, 0.125)
 AND (a.lat <> b.lat OR a.lon <> b.lon) AND b.temp IS NOT NULL
GROUP BY a.ts, a.lat, a.lon, a.temp
HAVING count(*) >= 3 AND abs(a.temp - median(b.temp)) > 5
