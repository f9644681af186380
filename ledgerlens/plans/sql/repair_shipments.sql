-- First feed row of each shipment with derivable values filled in, if it then passes the cleaning rules.
WITH city AS (
  SELECT DISTINCT ON (warehouse_id) warehouse_id, warehouse_city AS usual FROM (
    SELECT warehouse_id, warehouse_city, count(*) AS n FROM shipments WHERE warehouse_city IS NOT NULL GROUP BY ALL)
  ORDER BY warehouse_id, n DESC, warehouse_city),
f AS (SELECT DISTINCT ON (shipment_id) * FROM shipment_feed ORDER BY shipment_id, ingest_seq),
r AS (
  SELECT f.* REPLACE (
    coalesce(f.warehouse_city, city.usual) AS warehouse_city,
    coalesce(f.order_date, CAST(f.ship_date - to_seconds(CAST(f.processing_days * 86400 AS BIGINT)) + INTERVAL 12 HOUR AS DATE)) AS order_date,
    abs(f.shipping_cost) AS shipping_cost,
    coalesce((SELECT k FROM (VALUES ('DHL'), ('FedEx'), ('UPS'), ('USPS'), ('Local')) v(k) WHERE lower(k) = lower(trim(f.carrier, ' '))), f.carrier) AS carrier),
    CAST((f.warehouse_city IS NULL AND city.usual IS NOT NULL) AS INTEGER)
    + CAST((f.order_date IS NULL AND f.ship_date IS NOT NULL AND f.processing_days IS NOT NULL) AS INTEGER)
    + CAST(coalesce(f.shipping_cost < 0, false) AS INTEGER)
    + CAST(coalesce(f.carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')
                    AND lower(trim(f.carrier, ' ')) IN ('dhl', 'fedex', 'ups', 'usps', 'local'), false) AS INTEGER) AS repairs
  FROM f LEFT JOIN city ON city.warehouse_id = f.warehouse_id)
SELECT shipment_id, order_id, order_date, ship_date, delivery_date, warehouse_id, warehouse_city, region, carrier,
       product_line, processing_days, transit_days, total_days, shipping_cost, status, ingest_seq, load_timestamp, repairs
FROM r
WHERE order_date IS NOT NULL AND warehouse_city IS NOT NULL AND carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')
  AND NOT coalesce(delivery_date < CAST(order_date AS TIMESTAMP), false)
