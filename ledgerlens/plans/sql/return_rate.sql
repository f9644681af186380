-- Returned share of all distinct orders.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
t AS (SELECT count(*) AS orders, count(*) FILTER (WHERE status = 'Returned') AS returned_orders FROM o)
SELECT orders, returned_orders,
       CASE WHEN orders > 0 THEN CAST((20000 * returned_orders + orders) // (2 * orders) AS DOUBLE) / 100 END AS return_rate_pct
FROM t
