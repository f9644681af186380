-- Share of rows loaded more than 24 hours after shipping.
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE load_timestamp > ship_date + INTERVAL 24 HOUR) AS late FROM shipment_feed)
SELECT 'freshness' AS check_name, late AS late_rows,
       CASE WHEN n > 0 THEN CAST((200000 * late + n) // (2 * n) AS DOUBLE) / 1000 END AS late_arrival_pct
FROM t
