-- The seven notebook-profile rule counts with their share of rows.
WITH r AS (
  SELECT count(*) AS rows_total,
         count(*) FILTER (WHERE order_date IS NULL) AS missing_order_date,
         count(*) FILTER (WHERE warehouse_city IS NULL) AS missing_warehouse_city,
         count(*) FILTER (WHERE delivery_date IS NULL) AS missing_delivery_date,
         count(*) FILTER (WHERE delivery_date < CAST(order_date AS TIMESTAMP)) AS bad_date_order,
         count(*) FILTER (WHERE shipping_cost < 0) AS negative_cost,
         count(*) FILTER (WHERE carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')) AS unknown_known,
         count(*) FILTER (WHERE carrier IS NULL OR carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')) AS unknown_or_null
  FROM shipment_feed),
k AS (SELECT shipment_id, count(*) AS c FROM shipment_feed GROUP BY shipment_id),
d AS (SELECT count(*) FILTER (WHERE c > 1) AS duplicate_keys, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS extra_duplicate_rows FROM k),
l AS (
  SELECT 'missing_order_date' AS rule, missing_order_date AS cnt, rows_total FROM r
  UNION ALL SELECT 'missing_warehouse_city', missing_warehouse_city, rows_total FROM r
  UNION ALL SELECT 'missing_delivery_date', missing_delivery_date, rows_total FROM r
  UNION ALL SELECT 'bad_date_order', bad_date_order, rows_total FROM r
  UNION ALL SELECT 'negative_cost', negative_cost, rows_total FROM r
  UNION ALL SELECT 'unknown_carrier', unknown_or_null, rows_total FROM r
  UNION ALL SELECT 'duplicate_rows', extra_duplicate_rows, rows_total FROM r, d)
SELECT rule, cnt AS count,
       CASE WHEN rows_total > 0 THEN CAST((20000 * cnt + rows_total) // (2 * rows_total) AS DOUBLE) / 100 END AS pct_of_rows
FROM l
