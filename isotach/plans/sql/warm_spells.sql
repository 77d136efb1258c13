WITH hourly AS (SELECT *, month(ts) AS m FROM weather WHERE on_hour AND temp IS NOT NULL),
thresholds AS (
    SELECT lat, lon, m, list_sort(list(temp))[(9 * count(*) + 9) // 10] AS threshold
    FROM hourly GROUP BY ALL
)
SELECT lat, lon, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hour_count,
       max(temp)::FLOAT AS peak_temp, sum(temp - threshold) AS degree_hours
FROM (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY lat, lon ORDER BY ts)) AS run
    FROM hourly JOIN thresholds USING (lat, lon, m) WHERE temp > threshold
)
GROUP BY lat, lon, run HAVING count(*) >= 3
