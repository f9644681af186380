-- Status counts and row shares per product line.
WITH g AS (
  SELECT product_line, count(*) AS n, count(*) FILTER (WHERE status = 'On-time') AS ot,
         count(*) FILTER (WHERE status = 'Late') AS lt, count(*) FILTER (WHERE status = 'Failed') AS fl
  FROM shipments GROUP BY product_line)
SELECT product_line, ot AS on_time, lt AS late, fl AS failed,
       CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_share,
       CAST((20000 * lt + n) // (2 * n) AS DOUBLE) / 100 AS late_share,
       CAST((20000 * fl + n) // (2 * n) AS DOUBLE) / 100 AS failed_share
FROM g
