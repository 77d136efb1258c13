SELECT var_name, time0::DATE AS obs_date, count(*) AS row_count,
       count(DISTINCT time0) AS label_count,
       min(time0) AS first_time, max(time0) AS last_time
FROM staged SEMI JOIN variables USING (var_name) WHERE time0 IS NOT NULL
GROUP BY ALL
