-- On-time rate per Monday-start week.
WITH g AS (SELECT CAST(date_trunc('week', CAST(ship_date AS DATE)) AS DATE) AS week, count(*) AS n,
                  count(*) FILTER (WHERE status = 'On-time') AS ot FROM shipments GROUP BY 1)
SELECT week, n AS shipments, CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
       CAST((20000 * ot + n) // (2 * n) AS DOUBLE) / 100 >= 90 AS meets_target
FROM g
