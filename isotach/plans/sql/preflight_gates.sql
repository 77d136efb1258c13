WITH figures AS (
    SELECT file_year, file_month, var_name,
           max(lat) AS max_lat, min(lat) AS min_lat, max(lon) AS max_lon, min(lon) AS min_lon,
           count(time0)::DOUBLE AS row_count, count(DISTINCT time0::DATE)::DOUBLE AS day_count
    FROM (SELECT DISTINCT file_year, file_month, variables.var_name FROM grid_slices, variables)
    LEFT JOIN box_cells USING (file_year, file_month, var_name)
    GROUP BY ALL
),
demands (check_name, requirement, lowest, highest) AS (
    VALUES ('max_lat', '= 10.0', 10, 10), ('min_lat', '= -50.0', -50, -50),
           ('max_lon', '= 150.0', 150, 150), ('min_lon', '= 100.0', 100, 100),
           ('row_count', '> 10000', 10001, 'inf'::DOUBLE),
           ('day_count', 'BETWEEN 28 AND 31', 28, 31)
)
SELECT file_year, file_month, var_name, check_name, actual, requirement,
       coalesce(actual BETWEEN lowest AND highest, false) AS passed
FROM (
    FROM figures UNPIVOT INCLUDE NULLS (
        actual FOR check_name IN (max_lat, min_lat, max_lon, min_lon, row_count, day_count))
)
JOIN demands USING (check_name)
