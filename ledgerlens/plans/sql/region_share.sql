-- Revenue, distinct buyers and revenue share per region.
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
g AS (
  SELECT region, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS active_customers
  FROM fact GROUP BY region),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT region, revenue, active_customers,
       CASE WHEN t.total <> 0 THEN
         CAST(sign(revenue) * sign(t.total) *
              ((20000 * abs(CAST(revenue * 100 AS HUGEINT)) + abs(CAST(t.total * 100 AS HUGEINT)))
               // (2 * abs(CAST(t.total * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS share_of_total_pct
FROM g, t
