SELECT site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY distance_m, point_lat, point_lon)::INT
           AS place,
       point_lat, point_lon, distance_m
FROM (
    SELECT site_id, p.lat AS point_lat, p.lon AS point_lon,
           round(2 * 6371000 * asin(sqrt(least(1, abs(
               pow(sin(radians(p.lat - s.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - s.lon) / 2), 2)
           )))))::BIGINT AS distance_m
    FROM (FROM wind_sites WHERE lat BETWEEN -90 AND 90 AND isfinite(lon)) s,
         (SELECT DISTINCT lat, lon FROM weather) p
)
WHERE distance_m <= 50000
QUALIFY place <= 4
