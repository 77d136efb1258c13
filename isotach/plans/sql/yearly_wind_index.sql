SELECT lat, lon, year(ts)::INT AS cal_year, count(*) AS value_count, avg(speed) AS mean_speed,
       avg(usual) AS expected_speed, 100 * avg(speed) / nullif(avg(usual), 0) AS wind_index
FROM (
    SELECT *, avg(speed) OVER (PARTITION BY lat, lon, month(ts)) AS usual
    FROM weather WHERE speed IS NOT NULL
)
GROUP BY ALL
