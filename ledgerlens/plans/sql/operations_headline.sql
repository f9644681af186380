-- Status shares and exact means over all curated shipments.
WITH t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot, count(*) FILTER (WHERE status = 'Late') AS lt,
         count(*) FILTER (WHERE status = 'Failed') AS fl,
         CAST(sum(total_days) * 100 AS HUGEINT) AS td, CAST(sum(processing_days) * 100 AS HUGEINT) AS pd,
         CAST(sum(transit_days) * 100 AS HUGEINT) AS trd, CAST(sum(shipping_cost) * 100 AS HUGEINT) AS sc
  FROM shipments)
SELECT n AS shipments,
       CASE WHEN n > 0 THEN CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 END AS on_time_pct,
       CASE WHEN n > 0 THEN CAST((20000 * lt + n) // (2 * n) AS DOUBLE) / 100 END AS late_pct,
       CASE WHEN n > 0 THEN CAST((20000 * fl + n) // (2 * n) AS DOUBLE) / 100 END AS failed_pct,
       CASE WHEN n > 0 THEN CAST(sign(td) * ((2 * abs(td) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_lead_time_days,
       CASE WHEN n > 0 THEN CAST(sign(pd) * ((2 * abs(pd) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_processing_days,
       CASE WHEN n > 0 THEN CAST(sign(trd) * ((2 * abs(trd) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_transit_days,
       CASE WHEN n > 0 THEN CAST(sign(sc) * ((2 * abs(sc) + n) // (2 * n)) AS DOUBLE) / 100 END AS avg_shipping_cost
FROM t
