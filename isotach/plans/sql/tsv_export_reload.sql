SELECT var_name, lat, lon, time0, reading FROM staged SEMI JOIN variables USING (var_name)
