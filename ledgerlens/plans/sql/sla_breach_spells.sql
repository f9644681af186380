-- Runs of successive ship days below 90% on time, over the last 30 ship days of each warehouse and carrier.
WITH d AS (
  SELECT warehouse_id, carrier, CAST(ship_date AS DATE) AS day, count(*) AS n, count(*) FILTER (status = 'On-time') AS good
  FROM shipments GROUP BY ALL),
r AS (
  SELECT warehouse_id, carrier, day, row_number() OVER p AS i, sum(n) OVER w AS n, sum(good) OVER w AS good
  FROM d WINDOW p AS (PARTITION BY warehouse_id, carrier ORDER BY day),
                w AS (PARTITION BY warehouse_id, carrier ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
b AS (SELECT *, coalesce(i >= 5 AND 10 * good < 9 * n, false) AS below FROM r),
starts AS (
  SELECT *, CASE WHEN below AND NOT coalesce(lag(below) OVER (PARTITION BY warehouse_id, carrier ORDER BY day), false) THEN 1 ELSE 0 END AS s,
         max(day) OVER (PARTITION BY warehouse_id, carrier) AS latest FROM b),
g AS (SELECT *, sum(s) OVER (PARTITION BY warehouse_id, carrier ORDER BY day) AS spell FROM starts)
SELECT warehouse_id, carrier, min(day) AS first_day, max(day) AS last_day, count(*) AS ship_days,
       min(CAST((20000 * good + n) // (2 * n) AS DOUBLE) / 100) AS lowest_pct, max(day) = max(latest) AS ongoing
FROM g WHERE below GROUP BY warehouse_id, carrier, spell
