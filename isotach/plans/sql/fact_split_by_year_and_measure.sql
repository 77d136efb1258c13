SELECT year(ts)::INT AS cal_year, measure_name, count(*) AS row_count, count(value) AS value_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM fact_values GROUP BY ALL
