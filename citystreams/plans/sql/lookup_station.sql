-- First station catalogue line per distinct station code of the air messages.
WITH nothing AS (SELECT 1)
-- include: air_readings
-- include: station_catalog
, codes AS (SELECT DISTINCT estacion FROM air_dec)
SELECT c.estacion, f.s IS NOT NULL AS matched,
       CASE WHEN f.s IS NULL THEN 'Unknown' ELSE f.numero END AS numero,
       CASE WHEN f.s IS NULL THEN 'Unknown' ELSE f.s.name END AS station_name,
       CASE WHEN f.s IS NULL THEN 'Unknown' ELSE f.s.x END AS Xcoord,
       CASE WHEN f.s IS NULL THEN 'Unknown' ELSE f.s.y END AS Ycoord,
       CAST(CASE WHEN f.s IS NULL THEN 0 ELSE len(f.s.pollutants) END AS INTEGER) AS pollutant_count
FROM codes c LEFT JOIN first_station_line f ON c.estacion = f.numero
