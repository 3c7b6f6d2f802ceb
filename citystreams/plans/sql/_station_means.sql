-- include: sensor_means
-- include: proximity
, tagged AS (
  SELECT m.*, f.estacion FROM means m JOIN first_station f ON lower(m.codigo) = f.k
  WHERE f.estacion IS DISTINCT FROM '-1'
)
, st_spread AS (
  -- a sensor mean ending at e counts in the station windows ending at e .. e + 299
  SELECT estacion, mean, unnest(range(e, e + 300)) AS f FROM tagged
)
, station AS (
  SELECT estacion, f, avg(mean) AS mean FROM st_spread GROUP BY estacion, f
)
