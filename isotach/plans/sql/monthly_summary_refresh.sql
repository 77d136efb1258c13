SELECT lat, lon, year(ts)::INT AS cal_year, month(ts)::INT AS cal_month, count(*) AS row_count,
       count(speed) AS value_count, avg(speed) AS mean_speed, stddev_samp(speed) AS stddev_speed,
       max(speed)::FLOAT AS max_speed
FROM weather GROUP BY ALL
