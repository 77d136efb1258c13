SELECT var_name, time0::DATE AS obs_date, count(*) AS cell_count,
       count(*) - count(x) AS missing_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM (
    SELECT var_name, time0, lat, lon, min(reading) AS x
    FROM box_cells SEMI JOIN variables USING (var_name) GROUP BY ALL
)
GROUP BY ALL
