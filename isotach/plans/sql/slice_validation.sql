SELECT file_year, file_month, var_name, verdict, count(*) AS slice_count,
       coalesce(sum(len(cells)), 0)::BIGINT AS cell_count
FROM (
    SELECT *, CASE
        WHEN var_name NOT IN (FROM variables) THEN 'unknown_variable'
        WHEN cells IS NULL THEN 'no_cells'
        WHEN len(cells) <> len(lats) * len(lons) THEN 'wrong_size'
        WHEN year(time0) <> file_year OR month(time0) <> file_month THEN 'wrong_month'
        WHEN len([cell FOR cell IN cells IF isfinite(cell)]) = 0 THEN 'no_values'
        ELSE 'ok' END AS verdict
    FROM grid_slices
)
GROUP BY ALL
