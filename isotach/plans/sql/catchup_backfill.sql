WITH runs AS (
    SELECT run::DATE AS run_date, year(run - INTERVAL 1 MONTH)::INT AS file_year,
           month(run - INTERVAL 1 MONTH)::INT AS file_month
    FROM generate_series(DATE '2020-11-01', DATE '2021-03-01', INTERVAL 1 MONTH) AS dates (run)
),
new_keys AS (
    SELECT min(run_date) AS run_date
    FROM (
        SELECT run_date, time0 AS ts, lat, lon
        FROM loadable_cells JOIN runs USING (file_year, file_month)
        JOIN storage_ranges ON time0 >= starts AND time0 < ends
        GROUP BY ALL HAVING count(DISTINCT var_name) = 8
    ) ANTI JOIN facts USING (ts, lat, lon)
    GROUP BY ts, lat, lon
)
SELECT run_date, file_year, file_month,
       CASE WHEN object_key IS NULL THEN 'unavailable'
            WHEN failed_checks = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       if(object_key IS NULL, 0, coalesce(staged_rows, 0))::BIGINT AS staged_rows,
       if(object_key IS NULL, 0, coalesce(failed_checks, 48))::INT AS failed_checks,
       (SELECT count(*) FROM new_keys n WHERE n.run_date = runs.run_date) AS inserted_rows,
       (SELECT count(*) FROM new_keys n WHERE n.run_date <= runs.run_date)
           + (SELECT count(*) FROM facts) AS table_rows
FROM runs LEFT JOIN month_gates USING (file_year, file_month)
LEFT JOIN source_objects ON object_key = file_year || '/' || file_month || '/main.nc'
