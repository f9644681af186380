-- Stage lengths in days (2 places, from microsecond differences) and SLA status per feed row.
WITH f AS (
  SELECT ingest_seq, shipment_id, delivery_date,
         epoch_us(ship_date) - epoch_us(CAST(order_date AS TIMESTAMP)) AS p,
         epoch_us(delivery_date) - epoch_us(ship_date) AS t,
         epoch_us(delivery_date) - epoch_us(CAST(order_date AS TIMESTAMP)) AS tot
  FROM shipment_feed)
SELECT ingest_seq, shipment_id,
       CAST(sign(p) * ((200 * abs(p) + 86400000000) // 172800000000) AS DOUBLE) / 100 AS processing_days,
       CAST(sign(t) * ((200 * abs(t) + 86400000000) // 172800000000) AS DOUBLE) / 100 AS transit_days,
       CAST(sign(tot) * ((200 * abs(tot) + 86400000000) // 172800000000) AS DOUBLE) / 100 AS total_days,
       CASE WHEN delivery_date IS NULL THEN 'Failed'
            WHEN tot > 7 * 86400000000 THEN 'Late'
            WHEN tot IS NOT NULL THEN 'On-time' END AS status
FROM f
