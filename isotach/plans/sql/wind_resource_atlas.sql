SELECT lat, lon, height_m, count(*) AS value_count, avg(x) AS mean_speed,
       stddev_samp(x) AS stddev_speed, avg(0.5 * 1.225 * pow(x, 3)) AS power_density,
       avg((x BETWEEN 3 AND 25)::INT) AS usable_share
FROM (SELECT lat, lon, unnest([10, 100]) AS height_m, unnest([speed_10m, speed]) AS x FROM weather)
WHERE x IS NOT NULL GROUP BY ALL
