-- Each warehouse's on-time rate, the rate of all other warehouses, and the overall rate.
WITH g AS (SELECT warehouse_id, count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot FROM shipments GROUP BY 1),
t AS (SELECT sum(n) AS tn, sum(ot) AS tot FROM g)
SELECT warehouse_id, CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
       CASE WHEN tn - n > 0 THEN CAST((20000 * (tot - ot) + (tn - n)) // (2 * (tn - n)) AS DOUBLE) / 100 END AS on_time_pct_without,
       CAST((20000 * tot + tn) // (2 * tn) AS DOUBLE) / 100 AS overall_on_time_pct
FROM g, t
