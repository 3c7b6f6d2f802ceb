-- include: traffic_readings
-- include: sensor_catalog
SELECT t.feed, t.codigo, count(*) AS readings
FROM traffic t LEFT JOIN first_sensor f ON t.feed = f.catalog AND t.codigo = f.cod_cent
WHERE f.m IS NULL
GROUP BY t.feed, t.codigo
