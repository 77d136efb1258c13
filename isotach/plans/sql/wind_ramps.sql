WITH ramping AS (
    SELECT a.ts, a.lat, a.lon, a.speed - b.speed AS change,
           if(change > 0, 'up', 'down') AS ramp_kind
    FROM weather a JOIN weather b
        ON a.lat = b.lat AND a.lon = b.lon AND b.ts = a.ts - INTERVAL 3 HOUR
    WHERE a.on_hour AND abs(a.speed - b.speed) >= 3
)
SELECT lat, lon, min(ts) AS start_ts, max(ts) AS end_ts, ramp_kind, count(*) AS hour_count,
       arg_max(change, abs(change)) AS peak_change
FROM (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY lat, lon, ramp_kind ORDER BY ts)) AS run
    FROM ramping
)
GROUP BY lat, lon, ramp_kind, run
