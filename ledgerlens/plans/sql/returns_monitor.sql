-- Returned share of orders per month: all orders, those containing a category and those containing a product.
WITH o AS (SELECT DISTINCT ON (order_id) order_id, CAST(date_trunc('month', order_date) AS DATE) AS month, status FROM sales_orders),
l AS (SELECT o.*, p.category, p.product_id FROM o JOIN order_lines l ON l.order_id = o.order_id JOIN products p ON p.product_id = l.product_id),
x AS (
  SELECT month, 'all' AS level, NULL AS item, order_id, status FROM o
  UNION SELECT month, 'category', category, order_id, status FROM l
  UNION SELECT month, 'product', product_id, order_id, status FROM l),
g AS (SELECT month, level, item, count(*) AS orders, count(*) FILTER (WHERE status = 'Returned') AS returned_orders FROM x GROUP BY ALL)
SELECT *, CAST((20000 * returned_orders + orders) // (2 * orders) AS DOUBLE) / 100 AS return_rate_pct FROM g
