, prox_lines AS (
  SELECT ordinal, json_extract_string(line, '$.estacion') AS estacion, line
  FROM air_traffic_proximity
  WHERE NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_extract(line, '$.estacion') IS NOT NULL
)
, prox_codes AS (
  SELECT p.ordinal, p.estacion, lower(c.code) AS k
  FROM prox_lines p,
       LATERAL (SELECT unnest(CAST(coalesce(json_extract(p.line, '$.distancia.sum1000'), '[]') AS VARCHAR[])) AS code) c
  WHERE c.code IS NOT NULL
)
, first_station AS (
  SELECT k, arg_min(estacion, ordinal) AS estacion FROM prox_codes GROUP BY k
)
