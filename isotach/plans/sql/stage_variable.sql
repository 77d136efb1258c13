SELECT lat, lon, time0, reading AS air_temperature_at_2_metres
FROM box_cells
WHERE file_year = 2020 AND file_month = 10 AND var_name = 'air_temperature_at_2_metres'
