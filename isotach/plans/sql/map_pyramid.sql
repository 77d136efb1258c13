SELECT square_size, floor(lat / square_size) * square_size AS south,
       floor(lon / square_size) * square_size AS west, year(ts)::INT AS cal_year,
       count(*) AS row_count, count(DISTINCT (lat, lon)) AS point_count, avg(speed) AS mean_speed,
       max(speed)::FLOAT AS max_speed, avg(temp) AS mean_temp
FROM (SELECT *, unnest([0.25, 1, 4])::DOUBLE AS square_size FROM weather)
GROUP BY ALL
