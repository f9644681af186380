-- Dashboard rules per row: failing rows per rule, the score if that rule were fixed, and rows failing any rule.
WITH f AS (
  SELECT order_date IS NULL AS r1, warehouse_city IS NULL AS r2,
         coalesce(delivery_date < CAST(order_date AS TIMESTAMP), false) AS r3,
         coalesce(shipping_cost < 0, false) AS r4,
         carrier IS NULL OR carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local') AS r5,
         row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) > 1 AS r6
  FROM shipment_feed),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE r1) AS v1, count(*) FILTER (WHERE r2) AS v2, count(*) FILTER (WHERE r3) AS v3,
             count(*) FILTER (WHERE r4) AS v4, count(*) FILTER (WHERE r5) AS v5, count(*) FILTER (WHERE r6) AS v6,
             count(*) FILTER (WHERE r1 OR r2 OR r3 OR r4 OR r5 OR r6) AS va FROM f),
l AS (
  SELECT 'missing_order_date' AS rule, v1 AS violations, n - (v2 + v3 + v4 + v5 + v6) AS ok, n FROM c
  UNION ALL SELECT 'missing_warehouse_city', v2, n - (v1 + v3 + v4 + v5 + v6), n FROM c
  UNION ALL SELECT 'bad_date_order', v3, n - (v1 + v2 + v4 + v5 + v6), n FROM c
  UNION ALL SELECT 'negative_cost', v4, n - (v1 + v2 + v3 + v5 + v6), n FROM c
  UNION ALL SELECT 'unknown_carrier', v5, n - (v1 + v2 + v3 + v4 + v6), n FROM c
  UNION ALL SELECT 'duplicate_rows', v6, n - (v1 + v2 + v3 + v4 + v5), n FROM c)
SELECT rule, violations,
       CASE WHEN n > 0 THEN CAST(sign(ok) * ((200000 * abs(ok) + n) // (2 * n)) AS DOUBLE) / 1000 END AS score_if_fixed
FROM l
UNION ALL SELECT 'any_rule', va, CAST(NULL AS DOUBLE) FROM c
