WITH daily AS (
    SELECT lat, lon, ts::DATE AS obs_date, avg(temp) AS mean_temp
    FROM weather WHERE temp IS NOT NULL GROUP BY ALL
)
SELECT d.lat, d.lon, d.obs_date, d.mean_temp, count(b.mean_temp)::INT AS baseline_days,
       d.mean_temp - avg(b.mean_temp) AS anomaly,
       if(stddev_samp(b.mean_temp) >= 1e-6, anomaly / stddev_samp(b.mean_temp), NULL) AS z_score
FROM daily d LEFT JOIN daily b
  ON b.lat = d.lat AND b.lon = d.lon AND month(b.obs_date) = month(d.obs_date)
 AND year(b.obs_date) BETWEEN 1991 AND 2020
GROUP BY d.lat, d.lon, d.obs_date, d.mean_temp
