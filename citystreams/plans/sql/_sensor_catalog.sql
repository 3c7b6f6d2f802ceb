, catalog_lines AS (
  SELECT 'urban' AS catalog, ordinal, line FROM urban_sensor_catalog
  UNION ALL SELECT 'interurban', ordinal, line FROM interurban_sensor_catalog
)
, catalog_rows AS (
  SELECT catalog, ordinal,
         json_extract_string(line, '$.gid') AS gid, json_extract_string(line, '$.cod_cent') AS cod_cent,
         json_extract_string(line, '$.nombre') AS nombre, json_extract_string(line, '$.Xcoord') AS Xcoord,
         json_extract_string(line, '$.Ycoord') AS Ycoord
  FROM catalog_lines
  WHERE NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_extract(line, '$.gid') IS NOT NULL AND json_extract(line, '$.tipo_elem') IS NOT NULL
    AND json_extract(line, '$.idelem') IS NOT NULL AND json_extract(line, '$.cod_cent') IS NOT NULL
    AND json_extract(line, '$.nombre') IS NOT NULL AND json_extract(line, '$.Xcoord') IS NOT NULL
    AND json_extract(line, '$.Ycoord') IS NOT NULL
)
, first_sensor AS (
  SELECT catalog, cod_cent,
         arg_min(struct_pack(gid := gid, nombre := nombre, Xcoord := Xcoord, Ycoord := Ycoord), ordinal) AS m
  FROM catalog_rows WHERE cod_cent IS NOT NULL GROUP BY catalog, cod_cent
)
