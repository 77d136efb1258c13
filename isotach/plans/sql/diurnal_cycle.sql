SELECT (10 * floor(lat / 10))::INT AS lat_band, month(ts)::INT AS cal_month,
       (((hour(ts) + floor(lon / 15)) % 24 + 24) % 24)::INT AS solar_hour, count(*) AS row_count,
       avg(temp) AS mean_temp, avg(speed_10m) AS mean_speed_10m, avg(speed) AS mean_speed_100m
FROM weather GROUP BY ALL
