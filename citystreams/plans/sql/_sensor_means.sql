-- include: intensities
, slides AS (SELECT 'urban' AS feed, 10 AS slide UNION ALL SELECT 'interurban', 1)
, spread AS (
  -- every window end m * slide with m*slide - 300 <= t < m*slide
  SELECT i.feed, i.codigo, i.intensity, s.slide, w.m
  FROM intens i JOIN slides s USING (feed),
       LATERAL (SELECT unnest(range(CAST(floor(epoch_us(i.arrival_ts) / (s.slide * 1000000)) AS BIGINT) + 1,
                                    CAST(floor(epoch_us(i.arrival_ts) / (s.slide * 1000000)) AS BIGINT)
                                    + 300 // s.slide + 1)) AS m) w
)
, sums AS (
  SELECT feed, codigo, m * slide AS e, sum(coalesce(intensity, 0)) AS s, count(*) AS c,
         count(intensity) AS nv
  FROM spread GROUP BY feed, codigo, m, slide
)
, means AS (
  SELECT feed, codigo, e, CAST(sign(s) * (abs(s) // c) AS DOUBLE) AS mean
  FROM sums WHERE nv > 0
)
