SELECT * FROM usable WHERE reading IS NOT NULL AND time0 <= loaded_at
QUALIFY row_number() OVER (
    PARTITION BY var_name, lat, lon ORDER BY time0 DESC, loaded_at DESC, reading DESC) = 1
