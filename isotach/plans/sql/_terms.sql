-- Terms that the statements share. Missing values (null, NaN, infinite) are null in all of them.
WITH variables AS (
    SELECT unnest([
        'snow_density', 'air_pressure_at_mean_sea_level', 'dew_point_temperature_at_2_metres',
        'eastward_wind_at_10_metres', 'eastward_wind_at_100_metres',
        'northward_wind_at_10_metres', 'northward_wind_at_100_metres',
        'air_temperature_at_2_metres'
    ]) AS var_name
),
storage_ranges AS (
    SELECT first_year || '_' || last_year AS range_name,
           make_timestamp(first_year, 1, 1, 0, 0, 0) AS starts,
           make_timestamp(last_year, 12, 31, 23, 59, 59) AS ends
    FROM (VALUES (1949, 1987), (1988, 1995), (1996, 2003), (2004, 2011), (2012, 2019), (2020, 2029))
        AS years (first_year, last_year)
),
facts AS (
    SELECT ts, lat, lon, if(isfinite(COLUMNS('_')), COLUMNS('_'), NULL) FROM weather_facts
),
-- The facts as doubles, under short names.
weather AS (
    SELECT ts, lat, lon, ts = date_trunc('hour', ts) AS on_hour,
           air_temperature_at_2_metres::DOUBLE AS temp,
           dew_point_temperature_at_2_metres::DOUBLE AS dew,
           air_pressure_at_mean_sea_level::DOUBLE AS pressure,
           snow_density::DOUBLE AS snow,
           eastward_wind_at_100_metres::DOUBLE AS u,
           northward_wind_at_100_metres::DOUBLE AS v,
           wind_speed_100m::DOUBLE AS speed,
           wind_direction_100m::DOUBLE AS direction,
           wind_speed_10m::DOUBLE AS speed_10m,
           wind_direction_10m::DOUBLE AS direction_10m
    FROM facts
),
fact_values AS (
    SELECT * FROM facts UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS('_')))
),
staged AS (
    SELECT var_name, if(isfinite(lat), lat, NULL) AS lat, if(isfinite(lon), lon, NULL) AS lon,
           time0, if(isfinite(reading), reading, NULL) AS reading, loaded_at
    FROM staged_readings
),
usable AS (
    SELECT * FROM staged SEMI JOIN variables USING (var_name)
    WHERE time0 IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
latest_readings AS (
    SELECT * FROM usable WHERE reading IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY var_name, time0, lat, lon ORDER BY loaded_at DESC, reading DESC) = 1
),
grid_cells AS (
    SELECT * FROM (
        SELECT file_year, file_month, var_name, lats[k // len(lons) + 1] AS lat,
               lons[k % len(lons) + 1] AS lon, time0, if(isfinite(cell), cell, NULL) AS reading
        FROM (
            SELECT * EXCLUDE (cells), unnest(cells) AS cell, unnest(range(len(cells))) AS k
            FROM grid_slices WHERE len(cells) = len(lats) * len(lons)
        )
    ) WHERE isfinite(lat) AND isfinite(lon)
),
box_cells AS (
    SELECT * FROM grid_cells WHERE lat BETWEEN -50 AND 10 AND lon BETWEEN 100 AND 150
),
-- Per file month, the rows that a load stages and how many of its 48 checks they fail.
month_gates AS (
    SELECT file_year, file_month, sum(row_count) AS staged_rows, 48 - sum(passes) AS failed_checks
    FROM (
        SELECT file_year, file_month, count(*) AS row_count,
               (min(lat) = -50)::INT + (max(lat) = 10)::INT + (min(lon) = 100)::INT
               + (max(lon) = 150)::INT + (count(*) > 10000)::INT
               + (count(DISTINCT time0::DATE) BETWEEN 28 AND 31)::INT AS passes
        FROM box_cells SEMI JOIN variables USING (var_name)
        GROUP BY file_year, file_month, var_name
    ) GROUP BY ALL
),
-- The cells of the months that are published and pass their gates.
loadable_cells AS (
    SELECT * FROM box_cells
    SEMI JOIN variables USING (var_name)
    SEMI JOIN (FROM month_gates WHERE failed_checks = 0) USING (file_year, file_month)
    WHERE file_year || '/' || file_month || '/main.nc' IN (SELECT object_key FROM source_objects)
),
areas AS (
    SELECT * FROM area_boxes
    WHERE isfinite(lat_min) AND isfinite(lat_max) AND isfinite(lon_min) AND isfinite(lon_max)
),
site_points AS (
    SELECT site_id, hub_height_m, turbine_id,
           floor(lat * 8 + 0.5) / 8 AS lat, floor(lon * 8 + 0.5) / 8 AS lon
    FROM wind_sites WHERE isfinite(lat) AND isfinite(lon)
)
