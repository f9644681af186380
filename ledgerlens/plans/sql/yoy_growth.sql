-- Yearly-offset comparison of monthly net revenue.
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
m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue
  FROM fact GROUP BY 1, 2)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_year_revenue,
       CASE WHEN b.revenue <> 0 THEN
         CAST(sign(a.revenue - b.revenue) * sign(b.revenue) *
              ((20000 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) + abs(CAST(b.revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(b.revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
