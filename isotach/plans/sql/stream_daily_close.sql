SELECT var_name, lat, lon, time0::DATE AS obs_date, count(x) AS value_count, avg(x) AS mean_value,
       sum(late)::BIGINT AS late_rows
FROM (
    SELECT var_name, lat, lon, time0, count(*) FILTER (loaded_at >= time0::DATE + 3) AS late,
           last(reading ORDER BY loaded_at, reading) FILTER (loaded_at < time0::DATE + 3) AS x
    FROM usable WHERE reading IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
