, air_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, value, arrival_ts FROM air_quality_feed
)
, air_obj AS (
  SELECT *, json_extract(value, '$.listaHoras') AS lh
  FROM air_rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
, air_typed AS (
  SELECT kafka_partition, kafka_offset, arrival_ts,
         json_extract_string(value, '$.estacion') AS estacion,
         json_extract_string(value, '$.magnitud') AS magnitud,
         json_extract_string(value, '$.tecnica') AS tecnica,
         json_extract_string(value, '$.horario') AS horario,
         json_extract_string(value, '$.fecha') AS fecha,
         CASE WHEN lh IS NULL OR json_type(lh) = 'NULL' THEN CAST([] AS JSON[])
              WHEN json_type(lh) = 'ARRAY' THEN json_extract(lh, '$[*]') END AS hours
  FROM air_obj
  WHERE json_extract(value, '$.estacion') IS NOT NULL AND json_extract(value, '$.magnitud') IS NOT NULL
    AND json_extract(value, '$.tecnica') IS NOT NULL AND json_extract(value, '$.horario') IS NOT NULL
    AND json_extract(value, '$.fecha') IS NOT NULL
)
, air_dec AS (
  -- every hour entry must hold hora, valor and isValid
  SELECT * FROM air_typed
  WHERE hours IS NOT NULL
    AND coalesce(list_bool_and(list_transform(hours, lambda h: json_extract(h, '$.hora') IS NOT NULL
                                            AND json_extract(h, '$.valor') IS NOT NULL
                                            AND json_extract(h, '$.isValid') IS NOT NULL)), true)
)
, air_valid AS (
  SELECT *, list_extract(list_filter(hours, lambda h: json_extract_string(h, '$.isValid') = 'V'), -1) AS last_hour
  FROM air_dec
)
, air_hour AS (
  SELECT *, json_extract_string(last_hour, '$.hora') AS hora, json_extract_string(last_hour, '$.valor') AS valor
  FROM air_valid WHERE last_hour IS NOT NULL
)
