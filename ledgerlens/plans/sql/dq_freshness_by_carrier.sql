-- Late-loaded feed rows and their share per carrier value.
WITH g AS (SELECT carrier, count(*) AS n, count(*) FILTER (WHERE load_timestamp > ship_date + INTERVAL 24 HOUR) AS late
           FROM shipment_feed GROUP BY carrier)
SELECT carrier, n AS rows_total, late AS late_rows,
       CAST((200000 * late + n) // (2 * n) AS DOUBLE) / 1000 AS late_arrival_pct
FROM g
