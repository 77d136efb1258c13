SELECT time0, lat, lon, var_name, reading FROM usable
QUALIFY row_number() OVER (PARTITION BY var_name, time0, lat, lon ORDER BY reading NULLS LAST) = 1
