-- Weekly trading figures per channel and over all channels (channel NULL), growth against 52 weeks earlier.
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
s AS (SELECT date_trunc('week', order_date) AS w, channel AS ch, order_id, sum(gross_revenue) AS rev, sum(gross_profit) AS prof FROM fact GROUP BY ALL),
cells AS (
  SELECT w, ch, CAST(sum(rev) * 100 AS HUGEINT) AS rev, CAST(sum(prof) * 100 AS HUGEINT) AS prof, count(*) AS sales,
         0 AS orders, 0 AS returned, 0 AS sessions, 0 AS purchases FROM s GROUP BY ALL
  UNION ALL SELECT date_trunc('week', order_date), channel, 0, 0, 0, count(*), count(*) FILTER (WHERE status = 'Returned'), 0, 0 FROM o GROUP BY ALL
  UNION ALL SELECT date_trunc('week', date), channel, 0, 0, 0, 0, 0, sum(sessions), sum(purchases)
  FROM (SELECT DISTINCT ON (date, channel) * FROM daily_funnel) GROUP BY ALL),
g AS (
  SELECT CAST(w AS DATE) AS week, ch AS channel, sum(rev) AS rev, sum(prof) AS prof, sum(sales) AS sales, sum(orders) AS orders,
         sum(returned) AS returned, sum(sessions) AS sessions, sum(purchases) AS purchases
  FROM cells GROUP BY GROUPING SETS ((w, ch), (w)))
SELECT g.week, g.channel, CAST(g.rev AS DECIMAL(38,2)) / 100 AS net_revenue,
       CASE WHEN g.rev <> 0 THEN CAST(sign(g.prof) * sign(g.rev) * ((20000 * abs(g.prof) + abs(g.rev)) // (2 * abs(g.rev))) AS DOUBLE) / 100 END AS gross_margin_pct,
       CASE WHEN g.sales > 0 THEN CAST(sign(g.rev) * ((2 * abs(g.rev) + g.sales) // (2 * g.sales)) AS DOUBLE) / 100 END AS aov,
       CASE WHEN g.orders > 0 THEN CAST((20000 * g.returned + g.orders) // (2 * g.orders) AS DOUBLE) / 100 END AS return_rate_pct,
       CASE WHEN g.sessions > 0 THEN CAST((20000 * g.purchases + g.sessions) // (2 * g.sessions) AS DOUBLE) / 100 END AS conversion_pct,
       CASE WHEN p.rev <> 0 THEN CAST(sign(g.rev - p.rev) * sign(p.rev) * ((20000 * abs(g.rev - p.rev) + abs(p.rev)) // (2 * abs(p.rev))) AS DOUBLE) / 100 END AS yoy_growth_pct
FROM g LEFT JOIN g p ON p.week = g.week - 364 AND p.channel IS NOT DISTINCT FROM g.channel
