-- Periods longer than one window (300 s) between consecutive seconds with an
-- accepted reading, per traffic sensor.
-- include: intensities
, seconds AS (
  SELECT DISTINCT feed, codigo, CAST(floor(epoch_us(arrival_ts) / 1000000) AS BIGINT) AS s FROM intens
)
, steps AS (
  SELECT feed, codigo, lag(s) OVER (PARTITION BY feed, codigo ORDER BY s) AS prev, s FROM seconds
)
SELECT feed, codigo, to_timestamp(prev) AS last_reading, to_timestamp(s) AS next_reading, s - prev AS silent_seconds
FROM steps WHERE prev IS NOT NULL AND s - prev > 300
