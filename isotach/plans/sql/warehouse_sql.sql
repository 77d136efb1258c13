WITH cells AS (
    SELECT time0, lat, lon,
           min(reading::DOUBLE) FILTER (var_name = 'eastward_wind_at_100_metres') AS u,
           min(reading::DOUBLE) FILTER (var_name = 'northward_wind_at_100_metres') AS v
    FROM usable GROUP BY ALL
),
recent AS (
    SELECT lat, lon, count(*) AS staged_count, avg(sqrt(u * u + v * v)) AS staged_mean
    FROM cells WHERE u IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
history AS (
    SELECT lat, lon, count(speed) AS n, avg(speed) AS history_mean
    FROM weather WHERE ts < TIMESTAMP '2020-09-01' GROUP BY ALL
)
SELECT lat, lon, staged_count, staged_mean, coalesce(n, 0) AS history_count, history_mean,
       if(history_mean > 0, staged_mean / history_mean, NULL) AS wind_ratio
FROM recent LEFT JOIN history USING (lat, lon)
