WITH winds AS (SELECT * FROM weather WHERE u IS NOT NULL AND v IS NOT NULL)
SELECT c.ts, c.lat, c.lon, (e.v - w.v) / dx - (n.u - s.u) / dy AS vorticity,
       (e.u - w.u) / dx + (n.v - s.v) / dy AS divergence
FROM (SELECT *, 6371000 * radians(0.25) AS dy, dy * cos(radians(lat)) AS dx FROM weather) c
JOIN winds e ON e.ts = c.ts AND e.lat = c.lat AND e.lon = c.lon + 0.125
JOIN winds w ON w.ts = c.ts AND w.lat = c.lat AND w.lon = c.lon - 0.125
JOIN winds n ON n.ts = c.ts AND n.lon = c.lon AND n.lat = c.lat + 0.125
JOIN winds s ON s.ts = c.ts AND s.lon = c.lon AND s.lat = c.lat - 0.125
