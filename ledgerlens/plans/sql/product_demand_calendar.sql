-- Units and revenue of every product on every day of the fact's span, with sums over 30 calendar days.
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
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS date FROM fact),
grid AS (SELECT * FROM (SELECT DISTINCT product_id FROM fact), days),
daily AS (
  SELECT g.product_id, g.date, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(f.gross_revenue), 0) AS DECIMAL(38,2)) AS revenue
  FROM grid g LEFT JOIN fact f ON f.product_id = g.product_id AND f.order_date = g.date GROUP BY ALL)
SELECT *, CAST(sum(units) OVER w AS BIGINT) AS units_30d, CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS revenue_30d
FROM daily WINDOW w AS (PARTITION BY product_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
