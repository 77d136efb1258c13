WITH means AS (
    SELECT lat, lon, month(ts)::INT AS cal_month, year(ts) AS y, avg(temp) AS mean
    FROM weather WHERE temp IS NOT NULL GROUP BY ALL
)
SELECT *
FROM (
    SELECT lat, lon, cal_month, count(*)::INT AS year_count,
           10 * regr_slope(mean, y) AS linear_trend
    FROM means GROUP BY ALL HAVING count(*) >= 3
) JOIN (
    SELECT lat, lon, cal_month, 10 * median((b.mean - a.mean) / (b.y - a.y)) AS median_trend
    FROM means a JOIN means b USING (lat, lon, cal_month) WHERE a.y < b.y GROUP BY ALL
) USING (lat, lon, cal_month)
