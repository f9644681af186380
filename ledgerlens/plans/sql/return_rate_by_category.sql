-- Returned share of the distinct orders containing each category.
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
x AS (
  SELECT DISTINCT p.category, o.order_id, o.status
  FROM li JOIN products p ON li.product_id = p.product_id JOIN o ON li.order_id = o.order_id),
g AS (SELECT category, count(*) AS orders, count(*) FILTER (WHERE status = 'Returned') AS returned_orders FROM x GROUP BY category)
SELECT category, orders, returned_orders,
       CASE WHEN orders > 0 THEN CAST((20000 * returned_orders + orders) // (2 * orders) AS DOUBLE) / 100 END AS return_rate_pct
FROM g
