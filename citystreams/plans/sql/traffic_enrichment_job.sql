-- include: traffic_readings
-- include: sensor_catalog
SELECT CASE WHEN f.m IS NULL THEN 'Unknown' ELSE f.m.gid END AS idelem,
       t.codigo AS identif,
       CASE WHEN f.m IS NULL THEN 'Unknown' ELSE f.m.nombre END AS nombre,
       t."timestamp" AS fechaHora,
       CASE WHEN t.feed = 'urban' THEN '495' ELSE '494' END AS tipo_elem,
       t.intensidad, t.carga,
       CASE WHEN t.feed = 'urban' THEN '-1' ELSE t.velocidad END AS vmed,
       t.error,
       CASE WHEN f.m IS NULL THEN '-1' ELSE f.m.Xcoord END AS Xcoord,
       CASE WHEN f.m IS NULL THEN '-1' ELSE f.m.Ycoord END AS Ycoord
FROM traffic t LEFT JOIN first_sensor f ON t.feed = f.catalog AND t.codigo = f.cod_cent
