SELECT *, row_count / sum(row_count) OVER (PARTITION BY lat, lon) AS frequency
FROM (
    SELECT lat, lon,
           if(speed < 0.5, -1, (floor((direction + 15) / 30) % 12 + 12) % 12)::INT AS sector,
           CASE WHEN speed < 0.5 THEN 0 WHEN speed < 4 THEN 1 WHEN speed < 8 THEN 2
                WHEN speed < 12 THEN 3 ELSE 4 END AS speed_class,
           count(*) AS row_count
    FROM weather WHERE speed IS NOT NULL AND direction IS NOT NULL GROUP BY ALL
)
