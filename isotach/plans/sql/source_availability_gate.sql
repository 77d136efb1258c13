WITH runs AS (
    SELECT run::DATE AS run_date, strftime(run - INTERVAL 1 MONTH, '%Y/%-m/') AS prefix
    FROM generate_series(DATE '1979-02-01', DATE '2021-04-01', INTERVAL 1 MONTH) AS dates (run)
)
SELECT run_date, prefix || 'main.nc' AS marker_key,
       prefix || 'main.nc' IN (SELECT object_key FROM source_objects) AS available,
       count(object_key)::INT AS files_found, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(string_agg(var_name, ',' ORDER BY var_name) FILTER (object_key IS NULL), '')
           AS missing_variables
FROM (FROM runs, variables)
LEFT JOIN source_objects ON object_key = prefix || 'data/' || var_name || '.nc'
GROUP BY run_date, prefix
