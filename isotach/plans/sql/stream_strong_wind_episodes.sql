WITH firsts AS (
    SELECT * FROM usable WHERE reading IS NOT NULL AND var_name LIKE '%ward_wind_at_100_metres'
    QUALIFY row_number() OVER (
        PARTITION BY var_name, time0, lat, lon ORDER BY loaded_at, reading) = 1
),
strong AS (
    SELECT lat, lon, time0, sqrt(sum(pow(reading::DOUBLE, 2))) AS speed,
           lag(time0) OVER (PARTITION BY lat, lon ORDER BY time0) AS previous
    FROM firsts GROUP BY lat, lon, time0 HAVING count(*) = 2 AND speed >= 12
)
SELECT lat, lon, min(time0) AS start_time, max(time0) AS end_time, count(*) AS cell_count,
       max(speed) AS peak_speed
FROM (
    SELECT *, sum(if(time0 <= previous + INTERVAL 6 HOUR, 0, 1))
                  OVER (PARTITION BY lat, lon ORDER BY time0) AS episode
    FROM strong
)
GROUP BY lat, lon, episode
