SELECT split_part(object_key, '/', 1)::INT AS file_year,
       split_part(object_key, '/', 2)::INT AS file_month,
       max(modified_at) AS ready_at, sum(size_bytes)::BIGINT AS total_bytes,
       last_day(make_date(file_year, file_month, 1)) + 1 AS run_date
FROM source_objects
WHERE size_bytes > 0 AND regexp_extract(object_key, '^[1-9][0-9]{3}/(?:[1-9]|1[0-2])/(.*)$', 1)
    IN (SELECT 'data/' || var_name || '.nc' FROM variables UNION ALL SELECT 'main.nc')
GROUP BY file_year, file_month HAVING count(*) = 9
