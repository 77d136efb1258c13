SELECT var_name, lat, lon, time0, reading
FROM box_cells SEMI JOIN variables USING (var_name)
WHERE file_year = 2020 AND file_month = 10
