SELECT var_name, time0, lat, lon, count(*) AS row_count, count(DISTINCT reading) AS value_count,
       CASE WHEN time0 IS NULL OR lat IS NULL OR lon IS NULL THEN 'null_key'
            WHEN value_count > 1 THEN 'conflict' ELSE 'repeat' END AS problem
FROM staged GROUP BY var_name, time0, lat, lon
HAVING row_count > 1 OR problem = 'null_key'
