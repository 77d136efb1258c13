SELECT area_id, var_name, coalesce(cells, 0) AS cell_count, coalesce(points, 0) AS point_count,
       min_lat, max_lat, min_lon, max_lon,
       coalesce(min_lat = lat_min AND max_lat = lat_max AND min_lon = lon_min AND max_lon = lon_max,
                false) AS reaches_edges
FROM (FROM area_boxes, variables)
LEFT JOIN (
    SELECT area_id, var_name, count(*) AS cells, count(DISTINCT (lat, lon)) AS points,
           min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
    FROM grid_cells JOIN areas
        ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
    GROUP BY ALL
) USING (area_id, var_name)
