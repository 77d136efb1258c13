WITH used AS (
    SELECT ts, lat, lon, speed, temp, month(ts) AS m, year(ts) AS y
    FROM weather WHERE speed IS NOT NULL AND temp IS NOT NULL
),
counted AS (
    SELECT a.ts, lat, lon, m, a.y, count(*) AS total, count_if(a.y = b.y) AS n,
           abs(count_if(a.y = b.y AND b.speed <= a.speed) * total - count_if(b.speed <= a.speed) * n)
           + abs(count_if(a.y = b.y AND b.temp <= a.temp) * total - count_if(b.temp <= a.temp) * n)
           AS gap
    FROM used a JOIN used b USING (lat, lon, m) GROUP BY a.ts, lat, lon, m, a.y
),
candidates AS (
    SELECT lat, lon, m, y, n, total, sum(gap) AS gaps FROM counted GROUP BY lat, lon, m, y, n, total
    QUALIFY 2 * n >= max(n) OVER (PARTITION BY lat, lon, m)
),
typical AS (
    SELECT lat, lon, m, a.y, a.gaps / (2 * a.n * a.n * a.total) AS score,
           count(*)::INT AS candidate_count
    FROM candidates a JOIN candidates b USING (lat, lon, m)
    GROUP BY ALL HAVING bool_and((a.gaps * b.n * b.n, a.y) <= (b.gaps * a.n * a.n, b.y))
)
SELECT ts, lat, lon, speed::FLOAT AS wind_speed_100m, temp::FLOAT AS air_temperature_at_2_metres,
       score, candidate_count
FROM used JOIN typical USING (lat, lon, m, y)
