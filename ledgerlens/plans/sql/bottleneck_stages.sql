-- Mean, standard deviation (pop) and interpolated 95th percentile of stage days.
WITH s AS (
  SELECT 'Processing' AS stage, processing_days AS d FROM shipments
  UNION ALL SELECT 'Transit', transit_days FROM shipments),
g AS (SELECT stage, CAST(sum(d) * 100 AS HUGEINT) AS c, count(d) AS n, stddev_pop(CAST(d AS DOUBLE)) AS sd,
             quantile_cont(CAST(d AS DOUBLE), 0.95) AS p FROM s GROUP BY stage)
SELECT stage, CASE WHEN n > 0 THEN CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_days,
       round(sd, 2) AS stddev_days, round(p, 2) AS p95_days
FROM g
