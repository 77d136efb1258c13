SELECT var_name, time0::DATE AS obs_date, count(*) FILTER (ts IS NULL) AS new_count,
       count(ts) FILTER (value IS NULL) AS filled_count,
       count(*) FILTER (reading = value) AS same_count,
       count(*) FILTER (reading <> value) AS changed_count,
       avg(reading::DOUBLE - value) AS mean_change,
       max(abs(reading::DOUBLE - value)) AS max_abs_change
FROM latest_readings r
LEFT JOIN fact_values f
    ON ts = time0 AND f.lat = r.lat AND f.lon = r.lon AND measure_name = var_name
GROUP BY ALL
