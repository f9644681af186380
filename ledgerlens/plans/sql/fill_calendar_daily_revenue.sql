-- Daily revenue and orders for every calendar day between the first and last sales day.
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
d AS (SELECT order_date, sum(gross_revenue) AS revenue, count(DISTINCT order_id) AS orders FROM fact GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date FROM fact)
SELECT cal.date, CAST(coalesce(d.revenue, 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders
FROM cal LEFT JOIN d ON d.order_date = cal.date
