-- The cleaned feed against the curated shipments: rows missing on either side, and values that differ per column.
WITH clean AS (
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) AS rn FROM shipment_feed),
r AS (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate'
                 WHEN order_date IS NULL OR warehouse_city IS NULL THEN 'missing_field'
                 WHEN shipping_cost < 0 THEN 'negative_cost'
                 WHEN carrier IS NULL OR carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local') THEN 'unknown_carrier'
                 WHEN delivery_date < CAST(order_date AS TIMESTAMP) THEN 'bad_date_order' END AS reason
  FROM f)
SELECT shipment_id, order_id, order_date, ship_date, delivery_date, warehouse_id, warehouse_city, region, carrier,
       product_line, processing_days, transit_days, total_days, shipping_cost, status, ingest_seq, load_timestamp
FROM r WHERE reason IS NULL),
pairs AS (SELECT c AS a, s AS b FROM clean c JOIN shipments s ON s.shipment_id = c.shipment_id)
SELECT 'missing_in_curated' AS "check", count(*) AS compared,
       count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM shipments)) AS mismatches FROM clean
UNION ALL SELECT 'missing_in_clean', count(*), count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM clean)) FROM shipments
UNION ALL SELECT 'order_id', count(*), count(*) FILTER (a.order_id IS DISTINCT FROM b.order_id) FROM pairs
UNION ALL SELECT 'order_date', count(*), count(*) FILTER (a.order_date IS DISTINCT FROM b.order_date) FROM pairs
UNION ALL SELECT 'ship_date', count(*), count(*) FILTER (a.ship_date IS DISTINCT FROM b.ship_date) FROM pairs
UNION ALL SELECT 'delivery_date', count(*), count(*) FILTER (a.delivery_date IS DISTINCT FROM b.delivery_date) FROM pairs
UNION ALL SELECT 'warehouse_id', count(*), count(*) FILTER (a.warehouse_id IS DISTINCT FROM b.warehouse_id) FROM pairs
UNION ALL SELECT 'warehouse_city', count(*), count(*) FILTER (a.warehouse_city IS DISTINCT FROM b.warehouse_city) FROM pairs
UNION ALL SELECT 'region', count(*), count(*) FILTER (a.region IS DISTINCT FROM b.region) FROM pairs
UNION ALL SELECT 'carrier', count(*), count(*) FILTER (a.carrier IS DISTINCT FROM b.carrier) FROM pairs
UNION ALL SELECT 'product_line', count(*), count(*) FILTER (a.product_line IS DISTINCT FROM b.product_line) FROM pairs
UNION ALL SELECT 'processing_days', count(*), count(*) FILTER (a.processing_days IS DISTINCT FROM b.processing_days) FROM pairs
UNION ALL SELECT 'transit_days', count(*), count(*) FILTER (a.transit_days IS DISTINCT FROM b.transit_days) FROM pairs
UNION ALL SELECT 'total_days', count(*), count(*) FILTER (a.total_days IS DISTINCT FROM b.total_days) FROM pairs
UNION ALL SELECT 'shipping_cost', count(*), count(*) FILTER (a.shipping_cost IS DISTINCT FROM b.shipping_cost) FROM pairs
UNION ALL SELECT 'status', count(*), count(*) FILTER (a.status IS DISTINCT FROM b.status) FROM pairs
