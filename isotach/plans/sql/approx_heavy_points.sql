SELECT var_name, lat, lon, count(*) AS row_estimate,
       sum(count(*)) OVER (PARTITION BY var_name)::BIGINT AS total_rows
FROM usable GROUP BY var_name, lat, lon
QUALIFY 20 * row_estimate >= total_rows
