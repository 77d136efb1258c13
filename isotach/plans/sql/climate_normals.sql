SELECT lat, lon, cal_month, measure_name, count(*)::INT AS year_count, avg(mean) AS normal_value,
       stddev_samp(mean) AS year_stddev
FROM (
    SELECT lat, lon, year(ts), month(ts)::INT AS cal_month, measure_name, avg(value) AS mean
    FROM fact_values
    WHERE year(ts) BETWEEN 1991 AND 2020 AND value IS NOT NULL AND measure_name IN
        ('air_temperature_at_2_metres', 'air_pressure_at_mean_sea_level', 'wind_speed_100m')
    GROUP BY ALL
)
GROUP BY ALL
