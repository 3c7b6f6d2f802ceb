, station_lines AS (
  SELECT ordinal, line, json_extract(line, '$.contaminantes') AS pl
  FROM air_station_catalog
  WHERE NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_extract(line, '$.numero') IS NOT NULL AND json_extract(line, '$.estacion') IS NOT NULL
    AND json_extract(line, '$.Xcoord') IS NOT NULL AND json_extract(line, '$.Ycoord') IS NOT NULL
)
, station_typed AS (
  SELECT ordinal, json_extract_string(line, '$.numero') AS numero,
         json_extract_string(line, '$.estacion') AS name,
         json_extract_string(line, '$.Xcoord') AS x, json_extract_string(line, '$.Ycoord') AS y,
         CASE WHEN pl IS NULL OR json_type(pl) = 'NULL' THEN CAST([] AS JSON[])
              WHEN json_type(pl) = 'ARRAY' THEN json_extract(pl, '$[*]') END AS pollutants
  FROM station_lines
)
, station_rows AS (
  SELECT * FROM station_typed
  WHERE pollutants IS NOT NULL
    AND coalesce(list_bool_and(list_transform(pollutants, lambda p:
          json_extract(p, '$.magnitud') IS NOT NULL AND json_extract(p, '$.numMagnitud') IS NOT NULL
          AND json_extract(p, '$.unidadMedida') IS NOT NULL AND json_extract(p, '$.tecnica') IS NOT NULL
          AND json_extract(p, '$.numTecnica') IS NOT NULL)), true)
)
, first_station_line AS (
  SELECT numero, arg_min(struct_pack(name := name, x := x, y := y, pollutants := pollutants), ordinal) AS s
  FROM station_rows WHERE numero IS NOT NULL GROUP BY numero
)
