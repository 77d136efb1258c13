SELECT measure_name AS var_name, lat, lon, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS hour_count, value AS stuck_value
FROM (
    SELECT *, ts - to_hours(row_number() OVER (
               PARTITION BY measure_name, lat, lon, value ORDER BY ts))
                  AS run
    FROM fact_values SEMI JOIN variables ON var_name = measure_name
    WHERE ts = date_trunc('hour', ts) AND value IS NOT NULL AND measure_name <> 'snow_density'
)
GROUP BY measure_name, lat, lon, value, run HAVING count(*) >= 6
