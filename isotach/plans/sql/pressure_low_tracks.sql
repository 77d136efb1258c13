WITH RECURSIVE lows AS MATERIALIZED (
    SELECT a.ts, a.lat, a.lon, a.pressure::FLOAT AS pressure
    FROM weather a JOIN weather b
      ON a.ts = b.ts AND abs(a.lat - b.lat) IN (0, 0.125) AND abs(a.lon - b.lon) IN (0, 0.125)
     AND a.pressure < b.pressure
    GROUP BY ALL HAVING count(*) = 8
),
links AS MATERIALIZED (
    SELECT a.ts AS from_ts, a.lat AS from_lat, a.lon AS from_lon, b.*,
           pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2) AS distance
    FROM lows a JOIN lows b
      ON b.ts = a.ts + INTERVAL 1 HOUR AND abs(a.lat - b.lat) <= 0.25 AND abs(a.lon - b.lon) <= 0.25
    QUALIFY row_number() OVER (PARTITION BY a.ts, a.lat, a.lon ORDER BY distance, b.lat, b.lon) = 1
        AND row_number() OVER (PARTITION BY b.ts, b.lat, b.lon ORDER BY distance, a.lat, a.lon) = 1
),
steps AS (
    SELECT *, ts AS start_ts, lat AS start_lat, lon AS start_lon, 1::BIGINT AS step_no
    FROM lows ANTI JOIN links USING (ts, lat, lon)
    UNION ALL
    SELECT l.ts, l.lat, l.lon, l.pressure, start_ts, start_lat, start_lon, step_no + 1
    FROM steps s JOIN links l ON from_ts = s.ts AND from_lat = s.lat AND from_lon = s.lon
)
SELECT *, count(*) OVER (PARTITION BY start_ts, start_lat, start_lon) AS track_length FROM steps
