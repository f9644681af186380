-- Daily on-time rate and the rolling rate as a ratio of sums (rows frame).
WITH d AS (
  SELECT CAST(ship_date AS DATE) AS ship_date, count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot
  FROM shipments GROUP BY 1),
w AS (SELECT ship_date, n, ot, sum(ot) OVER (ORDER BY ship_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rot,
             sum(n) OVER (ORDER BY ship_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rn FROM d)
SELECT ship_date, n AS shipments, CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
       CAST((20000 * rot + rn) // (2 * rn) AS DOUBLE) / 100 AS rolling_30d_on_time_pct
FROM w
