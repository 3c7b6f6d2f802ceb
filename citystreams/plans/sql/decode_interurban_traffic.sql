-- Interurban readings whose message holds all eight keys.
WITH rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, value, arrival_ts FROM interurban_traffic_feed
), obj AS (
  SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT json_extract_string(value, '$.codigo') AS "codigo",
       json_extract_string(value, '$.nivelServicio') AS "nivelServicio",
       json_extract_string(value, '$.intensidad') AS "intensidad",
       json_extract_string(value, '$.velocidad') AS "velocidad",
       json_extract_string(value, '$.ocupacion') AS "ocupacion",
       json_extract_string(value, '$.error') AS "error",
       json_extract_string(value, '$.carga') AS "carga",
       json_extract_string(value, '$.timestamp') AS "timestamp",
       arrival_ts
FROM obj
WHERE json_extract(value, '$.codigo') IS NOT NULL
  AND json_extract(value, '$.nivelServicio') IS NOT NULL
  AND json_extract(value, '$.intensidad') IS NOT NULL
  AND json_extract(value, '$.velocidad') IS NOT NULL
  AND json_extract(value, '$.ocupacion') IS NOT NULL
  AND json_extract(value, '$.error') IS NOT NULL
  AND json_extract(value, '$.carga') IS NOT NULL
  AND json_extract(value, '$.timestamp') IS NOT NULL
