SELECT var_name, lat, lon, min(reading) AS reading, count(*) AS copies
FROM grid_cells WHERE time0 = TIMESTAMP '2020-12-01'
GROUP BY ALL
