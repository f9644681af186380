-- NULL counts on the raw feed and the share of rows missing order date or city.
WITH t AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE order_date IS NULL) AS mo, count(*) FILTER (WHERE warehouse_city IS NULL) AS mc,
         count(*) FILTER (WHERE delivery_date IS NULL) AS md,
         count(*) FILTER (WHERE order_date IS NULL OR warehouse_city IS NULL) AS crit
  FROM shipment_feed)
SELECT 'completeness' AS check_name, n AS rows_total, mo AS missing_order_date, mc AS missing_warehouse_city,
       md AS missing_delivery_date,
       CASE WHEN n > 0 THEN CAST((200000 * crit + n) // (2 * n) AS DOUBLE) / 1000 END AS critical_null_rate_pct
FROM t
