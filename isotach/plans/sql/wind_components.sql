WITH cells AS (SELECT var_name, time0, lat, lon, min(reading) AS reading FROM usable GROUP BY ALL)
SELECT time0, lat, lon,
       a.reading AS u_100m, b.reading AS u_10m, c.reading AS v_100m, d.reading AS v_10m
FROM cells a
JOIN cells b USING (time0, lat, lon)
JOIN cells c USING (time0, lat, lon)
JOIN cells d USING (time0, lat, lon)
WHERE a.var_name = 'eastward_wind_at_100_metres' AND b.var_name = 'eastward_wind_at_10_metres'
  AND c.var_name = 'northward_wind_at_100_metres' AND d.var_name = 'northward_wind_at_10_metres'
