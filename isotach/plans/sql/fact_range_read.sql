SELECT * FROM facts SEMI JOIN storage_ranges ON ts >= starts AND ts < ends
WHERE ts >= TIMESTAMP '1987-12-31 12:00:00' AND ts < TIMESTAMP '2000-01-01'
  AND lat BETWEEN -50 AND -20 AND lon BETWEEN 110 AND 150
