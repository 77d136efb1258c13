WITH delivered AS (
    SELECT time0 AS ts, lat, lon, count(*) = 8 AS complete, count(reading) > 0 AS has_reading,
           min(reading) FILTER (var_name = 'eastward_wind_at_100_metres') AS u100,
           min(reading) FILTER (var_name = 'eastward_wind_at_10_metres') AS u10,
           min(reading) FILTER (var_name = 'northward_wind_at_100_metres') AS v100,
           min(reading) FILTER (var_name = 'northward_wind_at_10_metres') AS v10,
           min(reading) FILTER (var_name = 'air_pressure_at_mean_sea_level') AS pressure,
           min(reading) FILTER (var_name = 'air_temperature_at_2_metres') AS temp,
           min(reading) FILTER (var_name = 'dew_point_temperature_at_2_metres') AS dew,
           min(reading) FILTER (var_name = 'snow_density') AS snow
    FROM (SELECT DISTINCT var_name, time0, lat, lon FROM usable)
    LEFT JOIN latest_readings USING (var_name, time0, lat, lon)
    GROUP BY ALL
),
changed AS (
    SELECT ts, lat, lon,
           coalesce(u100, eastward_wind_at_100_metres) AS u100,
           coalesce(u10, eastward_wind_at_10_metres) AS u10,
           coalesce(v100, northward_wind_at_100_metres) AS v100,
           coalesce(v10, northward_wind_at_10_metres) AS v10,
           coalesce(pressure, air_pressure_at_mean_sea_level),
           coalesce(temp, air_temperature_at_2_metres),
           coalesce(dew, dew_point_temperature_at_2_metres),
           coalesce(snow, snow_density),
           'updated' AS outcome
    FROM delivered JOIN facts USING (ts, lat, lon) WHERE has_reading
    UNION ALL
    SELECT * EXCLUDE (complete, has_reading), 'inserted'
    FROM delivered ANTI JOIN facts USING (ts, lat, lon)
    SEMI JOIN storage_ranges ON ts >= starts AND ts < ends
    WHERE complete
)
SELECT *, 'kept' AS outcome FROM facts ANTI JOIN changed USING (ts, lat, lon)
UNION ALL
SELECT * EXCLUDE (outcome),
       sqrt(pow(u10::DOUBLE, 2) + pow(v10::DOUBLE, 2))::FLOAT AS wind_speed_10m,
       (180 + degrees(atan2(u10::DOUBLE + 0.0, v10::DOUBLE + 0.0)))::FLOAT AS wind_direction_10m,
       sqrt(pow(u100::DOUBLE, 2) + pow(v100::DOUBLE, 2))::FLOAT AS wind_speed_100m,
       (180 + degrees(atan2(u100::DOUBLE + 0.0, v100::DOUBLE + 0.0)))::FLOAT AS wind_direction_100m,
       outcome
FROM changed
