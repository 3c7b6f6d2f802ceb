-- The air job's rows: project_air's fields plus the paired station mean.
-- include: station_means
-- include: air_readings
-- include: station_catalog
-- include: air_projected
SELECT a.estacion, a.codigoEst, a.Xcoord, a.Ycoord, a.fechaHora, a.magnitudNombre, a.magnitudCod,
       a.tecnicaNom, a.tecnicaCod, a.valor, s.mean AS nivelIntensidadTrafico
FROM air_out a JOIN station s
  ON a.code = s.estacion
 AND s.f > 5 * CAST(floor(epoch_us(a.arrival_ts) / 5000000) AS BIGINT)
 AND s.f <= 5 * CAST(floor(epoch_us(a.arrival_ts) / 5000000) AS BIGINT) + 5
