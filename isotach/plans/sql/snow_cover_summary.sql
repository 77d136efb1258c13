SELECT floor(lat)::INT AS lat_band, year(ts)::INT AS cal_year, month(ts)::INT AS cal_month,
       count(*) AS value_count, avg((snow > 100)::INT) AS snow_share,
       count(DISTINCT (lat, lon)) FILTER (snow > 100) AS snow_points,
       count(DISTINCT (lat, lon, ts::DATE)) FILTER (snow > 100) AS snow_point_days,
       avg(snow) FILTER (snow > 100) AS mean_density
FROM weather WHERE snow IS NOT NULL GROUP BY ALL
