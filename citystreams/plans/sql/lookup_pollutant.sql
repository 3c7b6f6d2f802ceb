-- First entry of the station's own pollutant list whose code equals magnitud.
WITH nothing AS (SELECT 1)
-- include: air_readings
-- include: station_catalog
, pairs AS (SELECT DISTINCT estacion, magnitud FROM air_dec)
, matched AS (
  SELECT p.estacion, p.magnitud,
         CASE WHEN f.s IS NULL THEN NULL
              ELSE list_extract(list_filter(f.s.pollutants, lambda q: json_extract_string(q, '$.numMagnitud') = p.magnitud), 1)
         END AS pol
  FROM pairs p LEFT JOIN first_station_line f ON p.estacion = f.numero
)
SELECT estacion, magnitud,
       CASE WHEN pol IS NULL THEN 'Unknown' ELSE json_extract_string(pol, '$.magnitud') END AS pollutant_name,
       CASE WHEN pol IS NULL THEN '-1' ELSE json_extract_string(pol, '$.numMagnitud') END AS pollutant_code,
       CASE WHEN pol IS NULL THEN 'Unknown' ELSE json_extract_string(pol, '$.unidadMedida') END AS unit,
       CASE WHEN pol IS NULL THEN 'Unknown' ELSE json_extract_string(pol, '$.tecnica') END AS technique,
       CASE WHEN pol IS NULL THEN '-1' ELSE json_extract_string(pol, '$.numTecnica') END AS technique_code
FROM matched
