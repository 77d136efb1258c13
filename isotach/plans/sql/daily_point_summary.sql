SELECT lat, lon, ts::DATE AS obs_date, count(*) AS row_count, min(temp)::FLOAT AS min_temp,
       max(temp)::FLOAT AS max_temp, avg(temp) AS mean_temp, avg(pressure) AS mean_pressure,
       avg(speed) AS mean_speed, max(speed)::FLOAT AS max_speed,
       180 + degrees(atan2(avg(u) FILTER (v IS NOT NULL) + 0.0,
           avg(v) FILTER (u IS NOT NULL) + 0.0))
           AS mean_direction
FROM weather GROUP BY ALL
