-- Rows in, rows kept and share dropped by cleaning.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) AS rn FROM shipment_feed),
r AS (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate'
                 WHEN order_date IS NULL OR warehouse_city IS NULL THEN 'missing_field'
                 WHEN shipping_cost < 0 THEN 'negative_cost'
                 WHEN carrier IS NULL OR carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local') THEN 'unknown_carrier'
                 WHEN delivery_date < CAST(order_date AS TIMESTAMP) THEN 'bad_date_order' END AS reason
  FROM f),
t AS (SELECT count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS clean_rows FROM r)
SELECT raw_rows, clean_rows,
       CASE WHEN raw_rows > 0 THEN CAST((20000 * (raw_rows - clean_rows) + raw_rows) // (2 * raw_rows) AS DOUBLE) / 100 END AS dropped_pct
FROM t
