SELECT var_name, time0::DATE AS obs_date, count(*) AS row_count,
       count(*) - count(reading) AS missing_count,
       count(*) FILTER (loaded_at >= time0::DATE + 2) AS late_count,
       min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon,
       coalesce(min(lat) = -50 AND max(lat) = 10 AND min(lon) = 100 AND max(lon) = 150, false)
           AS extent_ok
FROM staged SEMI JOIN variables USING (var_name) WHERE time0 IS NOT NULL
GROUP BY ALL
