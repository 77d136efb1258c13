SELECT lat, lon, year(obs_date)::INT AS cal_year, count(*)::INT AS day_count,
       sum(greatest(291.15 - middle, 0)) AS heating_degree_days,
       sum(greatest(middle - 291.15, 0)) AS cooling_degree_days,
       count(*) FILTER (lowest < 273.15)::INT AS frost_days
FROM (
    SELECT lat, lon, ts::DATE AS obs_date, min(temp) AS lowest,
           (min(temp) + max(temp)) / 2 AS middle
    FROM weather GROUP BY ALL HAVING count(temp) >= 18
)
GROUP BY ALL
