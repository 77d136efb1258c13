SELECT var_name, lat, lon, time0, reading FROM box_cells
