-- Ten best products by net revenue with their rank inside the category.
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
pp AS (
  SELECT f.product_id, p.product_name, p.category, CAST(sum(f.gross_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold
  FROM fact f JOIN products p ON f.product_id = p.product_id
  GROUP BY f.product_id, p.product_name, p.category),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_in_category FROM pp)
SELECT product_id, product_name, category, revenue, units_sold, rank_in_category
FROM r ORDER BY revenue DESC, product_id LIMIT 10
