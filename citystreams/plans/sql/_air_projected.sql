, air_projected AS (
  SELECT a.kafka_partition, a.kafka_offset, a.arrival_ts, a.estacion AS code, a.magnitud, a.fecha, a.hora, a.valor,
         s.s AS st,
         CASE WHEN s.s IS NULL THEN NULL
              ELSE list_extract(list_filter(s.s.pollutants, lambda p: json_extract_string(p, '$.numMagnitud') = a.magnitud), 1)
         END AS pol
  FROM air_hour a LEFT JOIN first_station_line s ON a.estacion = s.numero
)
, air_out AS (
  SELECT kafka_partition, kafka_offset, arrival_ts, code, magnitud,
         CASE WHEN st IS NULL THEN 'Unknown' ELSE st.name END AS estacion,
         CASE WHEN st IS NULL THEN 'Unknown' ELSE code END AS codigoEst,
         CASE WHEN st IS NULL THEN 'Unknown' ELSE st.x END AS Xcoord,
         CASE WHEN st IS NULL THEN 'Unknown' ELSE st.y END AS Ycoord,
         coalesce(fecha, 'null') || ' ' || coalesce(hora, 'null') || ':00' AS fechaHora,
         CASE WHEN pol IS NULL THEN 'Unknown' ELSE json_extract_string(pol, '$.magnitud') END AS magnitudNombre,
         magnitud AS magnitudCod,
         CASE WHEN pol IS NULL THEN 'Unknown' ELSE json_extract_string(pol, '$.tecnica') END AS tecnicaNom,
         CASE WHEN st IS NULL THEN 'Unknown' ELSE code END AS tecnicaCod,
         valor
  FROM air_projected
)
