-- Distinct orders per day and channel, all statuses.
SELECT order_date AS date, channel, count(DISTINCT order_id) AS purchases
FROM sales_orders GROUP BY order_date, channel
