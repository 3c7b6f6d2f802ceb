-- Decoded urban and interurban readings: one row per distinct record whose
-- value is a JSON object holding every key of its feed (null allowed).
WITH urban_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, value, arrival_ts FROM urban_traffic_feed
), urban_obj AS (
  SELECT * FROM urban_rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), urban AS (
  SELECT 'urban' AS feed, kafka_partition, kafka_offset, arrival_ts,
         json_extract_string(value, '$.codigo') AS codigo,
         json_extract_string(value, '$.intensidad') AS intensidad,
         json_extract_string(value, '$.carga') AS carga,
         json_extract_string(value, '$.error') AS error,
         json_extract_string(value, '$.timestamp') AS "timestamp",
         CAST(NULL AS VARCHAR) AS velocidad
  FROM urban_obj
  WHERE json_extract(value, '$.descripcion') IS NOT NULL AND json_extract(value, '$.codigo') IS NOT NULL
    AND json_extract(value, '$.nivelServicio') IS NOT NULL AND json_extract(value, '$.intensidad') IS NOT NULL
    AND json_extract(value, '$.intensidadSat') IS NOT NULL AND json_extract(value, '$.accesoAsociado') IS NOT NULL
    AND json_extract(value, '$.ocupacion') IS NOT NULL AND json_extract(value, '$.subarea') IS NOT NULL
    AND json_extract(value, '$.error') IS NOT NULL AND json_extract(value, '$.carga') IS NOT NULL
    AND json_extract(value, '$.timestamp') IS NOT NULL
), inter_rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, value, arrival_ts FROM interurban_traffic_feed
), inter_obj AS (
  SELECT * FROM inter_rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), inter AS (
  SELECT 'interurban' AS feed, kafka_partition, kafka_offset, arrival_ts,
         json_extract_string(value, '$.codigo') AS codigo,
         json_extract_string(value, '$.intensidad') AS intensidad,
         json_extract_string(value, '$.carga') AS carga,
         json_extract_string(value, '$.error') AS error,
         json_extract_string(value, '$.timestamp') AS "timestamp",
         json_extract_string(value, '$.velocidad') AS velocidad
  FROM inter_obj
  WHERE json_extract(value, '$.codigo') IS NOT NULL AND json_extract(value, '$.nivelServicio') IS NOT NULL
    AND json_extract(value, '$.intensidad') IS NOT NULL AND json_extract(value, '$.velocidad') IS NOT NULL
    AND json_extract(value, '$.ocupacion') IS NOT NULL AND json_extract(value, '$.error') IS NOT NULL
    AND json_extract(value, '$.carga') IS NOT NULL AND json_extract(value, '$.timestamp') IS NOT NULL
), traffic AS (
  SELECT * FROM urban UNION ALL SELECT * FROM inter
)
