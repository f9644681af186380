-- Scorecard, dashboard profile: extra duplicate rows, NULL carrier fails, unrounded.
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
d AS (SELECT count(*) FILTER (WHERE c > 1) AS duplicate_keys, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS extra_duplicate_rows FROM k)
SELECT rows_total, missing_order_date, missing_warehouse_city, bad_date_order, negative_cost,
       unknown_or_null AS unknown_carrier_rows, extra_duplicate_rows,
       CASE WHEN rows_total > 0 THEN 100.0 - 100.0 * (missing_order_date + missing_warehouse_city + bad_date_order + negative_cost
                                               + unknown_or_null + extra_duplicate_rows) / rows_total END AS dq_score_pct
FROM r, d
