WITH wide AS (
    SELECT time0 AS ts, lat, lon,
           min(reading) FILTER (var_name = 'eastward_wind_at_100_metres') AS u100,
           min(reading) FILTER (var_name = 'eastward_wind_at_10_metres') AS u10,
           min(reading) FILTER (var_name = 'northward_wind_at_100_metres') AS v100,
           min(reading) FILTER (var_name = 'northward_wind_at_10_metres') AS v10,
           min(reading) FILTER (var_name = 'air_pressure_at_mean_sea_level') AS pressure,
           min(reading) FILTER (var_name = 'air_temperature_at_2_metres') AS temp,
           min(reading) FILTER (var_name = 'dew_point_temperature_at_2_metres') AS dew,
           min(reading) FILTER (var_name = 'snow_density') AS snow
    FROM usable JOIN storage_ranges ON time0 >= starts AND time0 < ends
    GROUP BY ALL HAVING count(DISTINCT var_name) = 8
)
SELECT *, false AS is_new FROM facts
UNION ALL
SELECT *,
       sqrt(pow(u10::DOUBLE, 2) + pow(v10::DOUBLE, 2))::FLOAT AS wind_speed_10m,
       (180 + degrees(atan2(u10::DOUBLE + 0.0, v10::DOUBLE + 0.0)))::FLOAT AS wind_direction_10m,
       sqrt(pow(u100::DOUBLE, 2) + pow(v100::DOUBLE, 2))::FLOAT AS wind_speed_100m,
       (180 + degrees(atan2(u100::DOUBLE + 0.0, v100::DOUBLE + 0.0)))::FLOAT AS wind_direction_100m,
       true
FROM wide ANTI JOIN facts USING (ts, lat, lon)
