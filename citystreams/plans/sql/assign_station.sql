-- include: traffic_readings
-- include: proximity
, sensors AS (SELECT DISTINCT feed, codigo FROM traffic)
SELECT 'sum1000' AS band, s.feed, s.codigo, CASE WHEN f.k IS NULL THEN '-1' ELSE f.estacion END AS estacion
FROM sensors s LEFT JOIN first_station f ON lower(s.codigo) = f.k
