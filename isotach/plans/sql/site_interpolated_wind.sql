WITH corners AS (
    SELECT site_id, (floor(s.lat * 8) + north) / 8 AS corner_lat,
           (floor(s.lon * 8) + east) / 8 AS corner_lon,
           (1 - abs(s.lat - corner_lat) * 8) * (1 - abs(s.lon - corner_lon) * 8) AS weight
    FROM wind_sites s, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS steps (north, east)
    WHERE isfinite(s.lat) AND isfinite(s.lon)
)
SELECT site_id, ts, sum(weight * w.u) AS u, sum(weight * w.v) AS v,
       sqrt(pow(sum(weight * w.u), 2) + pow(sum(weight * w.v), 2)) AS speed
FROM (SELECT *, count(*) OVER (PARTITION BY site_id) AS needed FROM corners WHERE weight > 0)
JOIN weather w ON lat = corner_lat AND lon = corner_lon AND w.u IS NOT NULL AND w.v IS NOT NULL
GROUP BY site_id, ts, needed HAVING count(*) = needed
