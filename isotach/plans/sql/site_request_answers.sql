SELECT request_id,
       CASE WHEN s.site_id IS NULL THEN 'unknown_site' WHEN to_ts <= from_ts THEN 'bad_period'
            WHEN count(speed) = 0 THEN 'no_data' ELSE 'ok' END AS status,
       count(speed) AS value_count, avg(speed) AS mean_speed, max(speed)::FLOAT AS max_speed
FROM site_requests r
LEFT JOIN wind_sites s ON s.site_id = r.site_id
LEFT JOIN site_points p ON p.site_id = r.site_id
LEFT JOIN weather w ON w.lat = p.lat AND w.lon = p.lon
    AND ts >= coalesce(from_ts, '-infinity') AND ts < coalesce(to_ts, 'infinity')
GROUP BY request_id, s.site_id, from_ts, to_ts
