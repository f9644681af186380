-- Delivery before order, negative cost and implausible stored lead time.
SELECT 'validity' AS check_name,
       count(*) FILTER (WHERE delivery_date < CAST(order_date AS TIMESTAMP)) AS bad_date_order,
       count(*) FILTER (WHERE shipping_cost < 0) AS negative_cost,
       count(*) FILTER (WHERE total_days > 30) AS extreme_lead_time
FROM shipment_feed
