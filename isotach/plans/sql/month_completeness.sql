SELECT file_year, file_month, var_name, count(seen)::INT AS day_count,
       if(day_count BETWEEN 28 AND 31, 0, 1) AS verdict,
       count(seen) FILTER (year(seen) <> file_year OR month(seen) <> file_month)::INT AS stray_days,
       (coalesce(day(last_day(try(make_date(file_year, file_month, 1)))), 0)
        - day_count + stray_days)::INT AS absent_days,
       stray_days = 0 AND absent_days = 0 AND day_count > 0 AS complete
FROM (FROM (SELECT DISTINCT file_year, file_month FROM grid_slices), variables)
LEFT JOIN (
    SELECT DISTINCT file_year, file_month, var_name, time0::DATE AS seen
    FROM grid_slices WHERE len(cells) = len(lats) * len(lons)
) USING (file_year, file_month, var_name)
GROUP BY file_year, file_month, var_name
