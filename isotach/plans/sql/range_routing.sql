SELECT var_name,
       CASE WHEN time0 IS NULL THEN 'no_time' WHEN year(time0) < 1949 THEN 'too_early'
            WHEN time0 >= TIMESTAMP '2029-12-31 23:59:59' THEN 'too_late'
            ELSE coalesce(range_name, 'gap') END AS destination,
       count(*) AS row_count, min(time0) AS first_time, max(time0) AS last_time
FROM staged LEFT JOIN storage_ranges ON time0 >= starts AND time0 < ends
GROUP BY ALL
