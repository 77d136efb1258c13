SELECT lat, lon, hour(ts)::INT AS hour_of_day, count(*) AS row_count,
       avg(log10(speed / speed_10m)) AS mean_shear,
       median(log10(speed / speed_10m)) AS median_shear,
       avg(turn - 360 * floor((turn + 180) / 360)) AS mean_veer
FROM (SELECT *, direction - direction_10m AS turn FROM weather)
WHERE speed >= 3 AND speed_10m >= 3 AND turn IS NOT NULL
GROUP BY ALL
