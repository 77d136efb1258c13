SELECT lat, lon, previous + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, ts) - 1 AS hours_absent,
       (SELECT count(*) FROM (SELECT DISTINCT ts FROM weather WHERE on_hour) held
        WHERE held.ts > g.previous AND held.ts < g.ts) AS hours_held_elsewhere
FROM (
    SELECT lat, lon, ts, lag(ts) OVER (PARTITION BY lat, lon ORDER BY ts) AS previous
    FROM weather WHERE on_hour
) g
WHERE ts > previous + INTERVAL 1 HOUR
