SELECT var_name, time0, count(*) AS cell_count, count(*) - count(x) AS missing_count,
       min(x) AS min_value, max(x) AS max_value,
       sum(x * cos(radians(lat))) / sum(cos(radians(lat))) FILTER (x IS NOT NULL) AS mean_value
FROM (SELECT var_name, time0, lat, lon, min(reading) AS x FROM box_cells GROUP BY ALL)
GROUP BY ALL
