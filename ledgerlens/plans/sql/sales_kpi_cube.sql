-- Headline KPIs for each month, region and channel and all of them together, by grouping sets.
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
c AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, channel, grouping(month) = 1 AS all_months,
         grouping(region) = 1 AS all_regions, grouping(channel) = 1 AS all_channels,
         CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers
  FROM fact GROUP BY CUBE (month, region, channel))
SELECT month, region, channel, all_months, all_regions, all_channels, net_revenue, gross_profit,
       CASE WHEN net_revenue <> 0 THEN
         CAST(sign(gross_profit) * sign(net_revenue) *
              ((20000 * abs(CAST(gross_profit * 100 AS HUGEINT)) + abs(CAST(net_revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(net_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS gross_margin_pct,
       CAST(sign(net_revenue) * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DOUBLE) / 100 AS aov,
       orders, active_customers
FROM c
