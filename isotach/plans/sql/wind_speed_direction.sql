SELECT time0, lat, lon,
       sqrt(pow(u10::DOUBLE, 2) + pow(v10::DOUBLE, 2))::FLOAT AS wind_speed_10m,
       (180 + degrees(atan2(u10::DOUBLE + 0.0, v10::DOUBLE + 0.0)))::FLOAT AS wind_direction_10m,
       sqrt(pow(u100::DOUBLE, 2) + pow(v100::DOUBLE, 2))::FLOAT AS wind_speed_100m,
       (180 + degrees(atan2(u100::DOUBLE + 0.0, v100::DOUBLE + 0.0)))::FLOAT AS wind_direction_100m
FROM (
    SELECT time0, lat, lon,
           min(reading) FILTER (var_name = 'eastward_wind_at_100_metres') AS u100,
           min(reading) FILTER (var_name = 'eastward_wind_at_10_metres') AS u10,
           min(reading) FILTER (var_name = 'northward_wind_at_100_metres') AS v100,
           min(reading) FILTER (var_name = 'northward_wind_at_10_metres') AS v10
    FROM usable WHERE var_name LIKE '%ward_wind%'
    GROUP BY ALL HAVING count(DISTINCT var_name) = 4
)
