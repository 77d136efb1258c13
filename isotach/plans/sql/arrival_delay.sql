SELECT var_name, obs_date, len(waits) AS cell_count, waits[(len(waits) + 1) // 2] AS median_hours,
       waits[(95 * len(waits) + 99) // 100] AS p95_hours, waits[-1] AS max_hours, late_count
FROM (
    SELECT var_name, time0::DATE AS obs_date,
           list_sort(list((epoch_us(arrival) - epoch_us(time0)) / 3600e6)) AS waits,
           count(*) FILTER (arrival >= time0::DATE + 2) AS late_count
    FROM (SELECT var_name, time0, lat, lon, min(loaded_at) AS arrival FROM usable GROUP BY ALL)
    GROUP BY ALL
)
