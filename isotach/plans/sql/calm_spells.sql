SELECT lat, lon, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hour_count,
       avg(speed) AS mean_speed,
       row_number() OVER (PARTITION BY lat, lon ORDER BY count(*) DESC, min(ts))::INT AS place
FROM (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY lat, lon ORDER BY ts)) AS run
    FROM weather WHERE on_hour AND speed < 3
)
GROUP BY lat, lon, run HAVING count(*) >= 3
