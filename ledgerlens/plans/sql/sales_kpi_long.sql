-- The seven sales headline KPIs as (metric, value) rows.
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
fact AS (
  SELECT li.order_id, o.customer_id,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) AS gross_revenue,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) - CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS gross_profit
  FROM li JOIN products p ON li.product_id = p.product_id
  JOIN o ON li.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.status <> 'Cancelled'),
t AS (
  SELECT CAST(coalesce(sum(gross_revenue), 0) * 100 AS HUGEINT) AS rev, CAST(coalesce(sum(gross_profit), 0) * 100 AS HUGEINT) AS prof,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
  FROM fact),
r AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Returned') AS ret FROM o)
SELECT 'net_revenue' AS metric, CAST(rev AS DOUBLE) / 100 AS value FROM t
UNION ALL SELECT 'gross_profit', CAST(prof AS DOUBLE) / 100 FROM t
UNION ALL SELECT 'gross_margin_pct', CASE WHEN rev <> 0 THEN CAST(sign(prof) * sign(rev) * ((20000 * abs(prof) + abs(rev)) // (2 * abs(rev))) AS DOUBLE) / 100 END FROM t
UNION ALL SELECT 'aov', CASE WHEN orders > 0 THEN CAST(sign(rev) * ((2 * abs(rev) + orders) // (2 * orders)) AS DOUBLE) / 100 END FROM t
UNION ALL SELECT 'orders', CAST(orders AS DOUBLE) FROM t
UNION ALL SELECT 'active_customers', CAST(active_customers AS DOUBLE) FROM t
UNION ALL SELECT 'return_rate_pct', CASE WHEN n > 0 THEN CAST((20000 * ret + n) // (2 * n) AS DOUBLE) / 100 END FROM r
