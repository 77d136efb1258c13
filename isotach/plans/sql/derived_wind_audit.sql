WITH winds (ts, height_m, u, v, speed, direction) AS (
    SELECT ts, 10, eastward_wind_at_10_metres::DOUBLE, northward_wind_at_10_metres::DOUBLE,
           wind_speed_10m::DOUBLE, wind_direction_10m::DOUBLE
    FROM facts
    UNION ALL
    SELECT ts, 100, u, v, speed, direction FROM weather
),
errors AS (
    SELECT *, abs(speed - sqrt(u * u + v * v)) AS speed_error,
           abs(direction - 180 - degrees(atan2(u + 0.0, v + 0.0))) % 360 AS turn
    FROM winds
)
SELECT year(ts)::INT AS cal_year, month(ts)::INT AS cal_month, height_m, count(*) AS row_count,
       count(*) FILTER (u + v IS NOT NULL AND speed + direction IS NULL) AS underived_count,
       count(*) FILTER (u + v IS NULL AND coalesce(speed, direction) IS NOT NULL) AS orphan_count,
       count(*) FILTER (speed_error > 0.001 OR least(turn, 360 - turn) > 0.001) AS stale_count,
       max(speed_error) AS max_speed_error, max(least(turn, 360 - turn)) AS max_direction_error
FROM errors
GROUP BY ALL
