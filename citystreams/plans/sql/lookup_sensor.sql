-- include: traffic_readings
-- include: sensor_catalog
, sensors AS (SELECT DISTINCT feed, codigo FROM traffic)
SELECT s.feed, s.codigo, f.m IS NOT NULL AS matched,
       CASE WHEN f.m IS NULL THEN 'Unknown' ELSE f.m.gid END AS gid,
       CASE WHEN f.m IS NULL THEN 'Unknown' ELSE f.m.nombre END AS nombre,
       CASE WHEN f.m IS NULL THEN '-1' ELSE f.m.Xcoord END AS Xcoord,
       CASE WHEN f.m IS NULL THEN '-1' ELSE f.m.Ycoord END AS Ycoord
FROM sensors s LEFT JOIN first_sensor f ON s.feed = f.catalog AND s.codigo = f.cod_cent
