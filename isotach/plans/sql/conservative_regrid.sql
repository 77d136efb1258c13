WITH near AS (
    SELECT ts, lat, lon, measure_name, value::DOUBLE AS value,
           round(lat / 0.3125)::BIGINT + north AS lat_index,
           round(lon / 0.3125)::BIGINT + east AS lon_index,
           (lat_index - 0.5)::DOUBLE * 0.3125 AS south, (lon_index - 0.5)::DOUBLE * 0.3125 AS west
    FROM fact_values, range(-1, 2) AS up (north), range(-1, 2) AS across (east)
    WHERE value IS NOT NULL AND measure_name IN (FROM variables)
),
clipped AS (
    SELECT *, greatest(lat - 0.0625, south, -90) AS low,
           least(lat + 0.0625, south + 0.3125, 90) AS high,
           least(lon + 0.0625, west + 0.3125) - greatest(lon - 0.0625, west) AS width,
           width * (sin(radians(high)) - sin(radians(low))) AS area,
           sin(radians(least(south + 0.3125, 90))) - sin(radians(greatest(south, -90))) AS height
    FROM near
)
SELECT ts, lat_index, lon_index, measure_name, sum(value * area) / sum(area) AS mean_value,
       sum(area / (0.3125 * height)) AS coverage
FROM clipped WHERE high > low AND width > 0 GROUP BY ALL
