SELECT range_name, count(ts) // 12 AS row_count,
       count(DISTINCT (lat, lon)) FILTER (ts IS NOT NULL) AS point_count,
       min(ts) AS first_ts, max(ts) AS last_ts, count(value) AS value_count
FROM (SELECT range_name FROM storage_ranges UNION ALL SELECT 'unrouted')
LEFT JOIN (
    SELECT coalesce(range_name, 'unrouted') AS range_name, ts, lat, lon, value
    FROM fact_values LEFT JOIN storage_ranges ON ts >= starts AND ts < ends
) USING (range_name)
GROUP BY range_name
