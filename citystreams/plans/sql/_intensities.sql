-- include: traffic_readings
, intens AS (
  SELECT feed, codigo, arrival_ts, intensidad,
         CASE WHEN intensidad = '' THEN NULL ELSE TRY_CAST(intensidad AS BIGINT) END AS intensity
  FROM traffic
  WHERE intensidad = ''
     OR (regexp_full_match(intensidad, '[+-]?[0-9]+') AND TRY_CAST(intensidad AS BIGINT) IS NOT NULL)
)
