-- The stored fact per order month: it must equal the fact as computed anew.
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
  WHERE o.status <> 'Cancelled')
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS rows, count(DISTINCT order_id) AS orders,
       CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
FROM fact GROUP BY 1
