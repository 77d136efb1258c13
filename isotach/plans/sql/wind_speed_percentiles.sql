SELECT lat, lon, month(ts)::INT AS cal_month, count(*) AS value_count,
       quantile_cont(speed, 0.1) AS p10, quantile_cont(speed, 0.5) AS p50,
       quantile_cont(speed, 0.9) AS p90, quantile_cont(speed, 0.99) AS p99
FROM weather WHERE speed IS NOT NULL GROUP BY ALL
