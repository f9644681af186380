-- Rows whose non-NULL carrier is not an exact known carrier name.
SELECT 'referential' AS check_name,
       count(*) FILTER (WHERE carrier NOT IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local')) AS unknown_carrier_rows
FROM shipment_feed
