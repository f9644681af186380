-- Seven headline KPIs over the net fact; return rate over all distinct orders.
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
fact AS (
  SELECT li.order_item_id, li.order_id, o.order_date, o.customer_id, o.channel, o.status, li.product_id,
         p.category, li.quantity,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) AS gross_revenue,
         CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS cost,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) - CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS gross_profit,
         c.country, c.region, c.segment
  FROM li
  JOIN products p ON li.product_id = p.product_id
  JOIN o ON li.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.status <> 'Cancelled'),
t AS (
  SELECT CAST(coalesce(sum(gross_revenue), 0) AS DECIMAL(38,2)) AS net_revenue,
         CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(38,2)) AS gross_profit,
         count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS active_customers
  FROM fact),
r AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE status = 'Returned') AS ret
  FROM (SELECT DISTINCT ON (order_id) * FROM sales_orders))
SELECT net_revenue, gross_profit,
       CASE WHEN net_revenue <> 0 THEN
         CAST(sign(gross_profit) * sign(net_revenue) *
              ((20000 * abs(CAST(gross_profit * 100 AS HUGEINT)) + abs(CAST(net_revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(net_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS gross_margin_pct,
       CASE WHEN orders > 0 THEN
         CAST(sign(net_revenue) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DOUBLE) / 100 END AS aov,
       orders, active_customers,
       CASE WHEN r.n > 0 THEN CAST((20000 * r.ret + r.n) // (2 * r.n) AS DOUBLE) / 100 END AS return_rate_pct
FROM t, r
