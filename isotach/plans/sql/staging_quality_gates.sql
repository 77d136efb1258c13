WITH statistics AS (
    SELECT var_name, max(lat) AS max_lat, min(lat) AS min_lat, max(lon) AS max_lon,
           min(lon) AS min_lon, count(time0)::DOUBLE AS row_count,
           count(DISTINCT time0::DATE)::DOUBLE AS day_count
    FROM variables LEFT JOIN staged_readings USING (var_name)
    GROUP BY ALL
)
SELECT var_name, check_name, if(isfinite(found), found, NULL) AS actual,
       coalesce(CASE check_name
           WHEN 'max_lat' THEN found = 10 WHEN 'min_lat' THEN found = -50
           WHEN 'max_lon' THEN found = 150 WHEN 'min_lon' THEN found = 100
           WHEN 'row_count' THEN found > 10000 ELSE found BETWEEN 28 AND 31 END, false) AS passed
FROM statistics UNPIVOT INCLUDE NULLS (found FOR check_name IN (COLUMNS(* EXCLUDE (var_name))))
