SELECT ts + to_hours(step) AS ts, lat, lon, temp + (next_temp - temp) * step / apart AS filled_temp,
       (apart - 1)::INT AS gap_hours
FROM (
    SELECT *, date_diff('hour', ts, lead(ts) OVER point) AS apart,
           lead(temp) OVER point AS next_temp
    FROM weather WHERE on_hour AND temp IS NOT NULL
    WINDOW point AS (PARTITION BY lat, lon ORDER BY ts)
) JOIN range(1, 7) AS steps (step) ON step < apart AND apart <= 7
