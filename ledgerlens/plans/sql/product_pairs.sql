-- Pairs of products in the same order, by a self join of distinct order and product.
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
b AS (SELECT DISTINCT order_id, product_id FROM fact),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, na.n AS orders_a, nb.n AS orders_b, orders_both, 100.0 * orders_both / CAST(na.n AS DOUBLE) AS attach_a_pct,
       100.0 * orders_both / CAST(nb.n AS DOUBLE) AS attach_b_pct,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
