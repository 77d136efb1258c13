SELECT ts, lat, lon, problem, found::FLOAT AS found_value
FROM (
    SELECT ts, lat, lon,
           if(temp NOT BETWEEN 170 AND 340, temp, NULL) AS temperature_range,
           if(pressure NOT BETWEEN 85000 AND 110000, pressure, NULL) AS pressure_range,
           if(snow NOT BETWEEN 50 AND 600, snow, NULL) AS snow_range,
           if(speed NOT BETWEEN 0 AND 100, speed, NULL) AS speed_range,
           if(direction NOT BETWEEN 0 AND 360, direction, NULL) AS direction_range,
           if(dew - temp > 0.5, dew, NULL) AS dew_above_temperature
    FROM weather
) UNPIVOT (found FOR problem IN (COLUMNS('_')))
