-- Carrier scorecard; cost per on-time delivery on the total-cost basis.
WITH g AS (
  SELECT carrier, count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot,
         count(*) FILTER (WHERE status = 'Failed') AS fl,
         CAST(sum(transit_days) * 100 AS HUGEINT) AS trd, CAST(sum(shipping_cost) * 100 AS HUGEINT) AS sc
  FROM shipments GROUP BY carrier)
SELECT carrier, n AS shipments,
       CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
       CAST((20000 * fl + n) // (2 * n) AS DOUBLE) / 100 AS failed_pct,
       CAST(sign(trd) * ((2 * abs(trd) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_transit_days,
       CAST(sign(sc) * ((2 * abs(sc) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_cost,
       CASE WHEN ot > 0 THEN CAST(sign(sc) * ((2 * abs(sc) + ot) // (2 * ot)) AS DOUBLE) / 100 END AS cost_per_on_time_delivery
FROM g
