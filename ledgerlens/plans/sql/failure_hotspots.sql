-- Failure rate and share of all failures per warehouse and carrier.
WITH g AS (SELECT warehouse_id, carrier, count(*) AS n, count(*) FILTER (WHERE status = 'Failed') AS fl
           FROM shipments GROUP BY 1, 2),
t AS (SELECT sum(fl) AS tf FROM g)
SELECT warehouse_id, carrier, n AS shipments, fl AS failed,
       CAST((20000 * fl + n) // (2 * n) AS DOUBLE) / 100 AS failure_rate_pct,
       CASE WHEN tf > 0 THEN CAST((20000 * fl + tf) // (2 * tf) AS DOUBLE) / 100 END AS share_of_failures_pct
FROM g, t
