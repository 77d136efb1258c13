SELECT lat, lon, record_name, value AS record_value, min(ts) AS first_ts, count(*) AS times_reached
FROM fact_values JOIN (
    VALUES ('hottest', 'air_temperature_at_2_metres', 1),
           ('coldest', 'air_temperature_at_2_metres', -1),
           ('windiest', 'wind_speed_100m', 1),
           ('lowest_pressure', 'air_pressure_at_mean_sea_level', -1),
           ('densest_snow', 'snow_density', 1)
) AS records (record_name, measure_name, sense) USING (measure_name)
WHERE value IS NOT NULL
GROUP BY lat, lon, record_name, sense, value
QUALIFY rank() OVER (PARTITION BY lat, lon, record_name ORDER BY sense * value DESC) = 1
