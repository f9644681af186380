-- Warehouse scorecard.
WITH g AS (
  SELECT warehouse_id, warehouse_city, count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot,
         CAST(sum(processing_days) * 100 AS HUGEINT) AS pd, CAST(sum(transit_days) * 100 AS HUGEINT) AS trd,
         CAST(sum(total_days) * 100 AS HUGEINT) AS td, CAST(sum(shipping_cost) * 100 AS HUGEINT) AS sc
  FROM shipments GROUP BY warehouse_id, warehouse_city),
card AS (
  SELECT warehouse_id, warehouse_city, n AS shipments,
         CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
         CAST(sign(pd) * ((2 * abs(pd) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_processing_days,
         CAST(sign(trd) * ((2 * abs(trd) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_transit_days,
         CAST(sign(td) * ((2 * abs(td) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_lead_time,
         CAST(sign(sc) * ((2 * abs(sc) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_cost
  FROM g)
SELECT * FROM card
