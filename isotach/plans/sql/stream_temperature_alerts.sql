SELECT time0, lat, lon, reading, loaded_at, (reading - mean) / deviation AS z_score
FROM (SELECT *, month(time0) AS m FROM usable WHERE var_name = 'air_temperature_at_2_metres')
JOIN (
    SELECT lat, lon, month(ts) AS m, avg(temp) AS mean, stddev_samp(temp) AS deviation
    FROM weather GROUP BY ALL HAVING count(temp) >= 20 AND deviation >= 1e-6
) USING (lat, lon, m)
WHERE abs(z_score) > 3
QUALIFY row_number() OVER (PARTITION BY time0, lat, lon ORDER BY loaded_at, reading) = 1
