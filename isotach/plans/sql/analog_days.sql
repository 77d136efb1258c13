WITH complete AS (
    SELECT lat, lon, ts::DATE AS obs_date, list(speed ORDER BY ts) AS speeds
    FROM weather WHERE on_hour GROUP BY ALL HAVING count(speed) = 24
)
SELECT lat, lon, obs_date,
       row_number() OVER (PARTITION BY lat, lon, obs_date ORDER BY distance, analog_date)::INT
           AS place,
       analog_date, distance
FROM (
    SELECT lat, lon, a.obs_date, b.obs_date AS analog_date,
           list_distance(a.speeds, b.speeds) / sqrt(24) AS distance
    FROM complete a JOIN complete b USING (lat, lon) WHERE b.obs_date < a.obs_date
)
QUALIFY place <= 3
