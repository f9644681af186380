-- Shipment ids seen more than once and the extra rows they cause.
WITH k AS (SELECT shipment_id, count(*) AS c FROM shipment_feed GROUP BY shipment_id)
SELECT 'uniqueness' AS check_name, (SELECT count(*) FROM shipment_feed) AS rows_total,
       count(*) FILTER (WHERE c > 1) AS duplicate_keys, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS extra_duplicate_rows
FROM k
