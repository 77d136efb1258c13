SELECT lat, lon, year_count, highest_speed, a - b * ln(-ln(1 - 1 / 10)) AS speed_10y,
       a - b * ln(-ln(1 - 1 / 50)) AS speed_50y
FROM (
    SELECT lat, lon, count(*)::INT AS year_count, max(peak)::FLOAT AS highest_speed,
           stddev_samp(peak) * sqrt(6) / pi() AS b, avg(peak) - 0.5772156649 * b AS a
    FROM (SELECT lat, lon, year(ts), max(speed) AS peak FROM weather GROUP BY ALL)
    WHERE peak IS NOT NULL GROUP BY lat, lon HAVING count(*) >= 5
)
