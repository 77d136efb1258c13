SELECT var_name, loaded_at::DATE AS delivered_on,
       CASE WHEN reading IN (-999, -9999, -32767) THEN 'placeholder'
            WHEN var_name LIKE '%temperature%' AND reading::DOUBLE + 273.15 BETWEEN 170 AND 340
                THEN 'celsius'
            ELSE 'out_of_range' END AS problem,
       count(*) AS row_count, min(reading) AS min_reading, max(reading) AS max_reading
FROM usable
WHERE NOT CASE WHEN var_name LIKE '%temperature%' THEN reading BETWEEN 170 AND 340
               WHEN var_name LIKE '%pressure%' THEN reading BETWEEN 85000 AND 110000
               WHEN var_name LIKE '%wind%' THEN reading BETWEEN -100 AND 100
               ELSE reading BETWEEN 50 AND 600 END
GROUP BY ALL
