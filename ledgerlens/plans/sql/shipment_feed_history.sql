-- Every version of each shipment in load order: a row counts if anything but its arrival differs from the row before.
WITH f AS (
  SELECT *, row(order_id, order_date, ship_date, delivery_date, warehouse_id, warehouse_city, region, carrier, product_line,
                processing_days, transit_days, total_days, shipping_cost, status) AS content
  FROM shipment_feed),
c AS (SELECT *, lag(content) OVER (PARTITION BY shipment_id ORDER BY load_timestamp, ingest_seq) AS before FROM f),
v AS (SELECT *, row_number() OVER w AS version, lead(load_timestamp) OVER w AS valid_to FROM c WHERE content IS DISTINCT FROM before
      WINDOW w AS (PARTITION BY shipment_id ORDER BY load_timestamp, ingest_seq))
SELECT shipment_id, version, order_id, order_date, ship_date, delivery_date, warehouse_id, warehouse_city, region, carrier, product_line,
       processing_days, transit_days, total_days, shipping_cost, status, load_timestamp AS valid_from, valid_to
FROM v
