SELECT *, coalesce(if(check_name = 'row_count', actual > expected, actual = expected), false)
       AS passed
FROM (
    SELECT unnest(['max_lat', 'min_lat', 'max_lon', 'min_lon', 'row_count']) AS check_name,
           unnest([max(lat), min(lat), max(lon), min(lon), count(*)]) AS actual,
           unnest([10, -50, 150, 100, 10000])::DOUBLE AS expected
    FROM weather_facts
)
