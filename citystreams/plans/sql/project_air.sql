-- Air output fields of each air record with a valid hour.
WITH nothing AS (SELECT 1)
-- include: air_readings
-- include: station_catalog
-- include: air_projected
SELECT estacion, codigoEst, Xcoord, Ycoord, fechaHora, magnitudNombre, magnitudCod, tecnicaNom, tecnicaCod, valor
FROM air_out
