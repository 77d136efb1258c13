SELECT ts, tile_lat, tile_lon, [by_slot[slot] FOR slot IN range(64)] AS speeds, value_count
FROM (
    SELECT ts, floor(lat)::INT AS tile_lat, floor(lon)::INT AS tile_lon,
           map(list((64 * (lat - floor(lat)) + 8 * (lon - floor(lon)))::BIGINT),
               list(wind_speed_100m)) AS by_slot,
           count(wind_speed_100m)::INT AS value_count
    FROM facts WHERE lat % 0.125 = 0 AND lon % 0.125 = 0
    GROUP BY ALL
)
