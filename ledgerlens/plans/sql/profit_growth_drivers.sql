-- Yearly change in gross profit per product: the part that follows all units sold, and the rest.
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
y AS (SELECT year(order_date) AS y, product_id, category, CAST(sum(gross_profit) * 100 AS HUGEINT) AS profit, sum(quantity) AS q FROM fact GROUP BY ALL),
u AS (SELECT y, CAST(sum(q) AS HUGEINT) AS q FROM y GROUP BY y),
k AS (SELECT DISTINCT n.y, r.product_id, r.category, n.q AS now, b.q AS before
      FROM u n JOIN u b ON b.y = n.y - 1 JOIN y r ON r.y IN (n.y, b.y)),
g AS (
  SELECT k.*, coalesce(p.profit, 0) AS prior, coalesce(c.profit, 0) AS profit
  FROM k LEFT JOIN y p ON p.y = k.y - 1 AND p.product_id = k.product_id LEFT JOIN y c ON c.y = k.y AND c.product_id = k.product_id),
v AS (SELECT *, CASE WHEN before <> 0 THEN sign(prior) * sign(now - before) * sign(before)
                     * ((2 * abs(prior * (now - before)) + abs(before)) // (2 * abs(before))) END AS volume FROM g)
SELECT CAST(y AS INTEGER) AS year, product_id, category, CAST(prior AS DECIMAL(38,2)) / 100 AS prior_profit, CAST(profit AS DECIMAL(38,2)) / 100 AS profit,
       CAST(volume AS DECIMAL(38,2)) / 100 AS volume_effect, CAST(profit - prior - volume AS DECIMAL(38,2)) / 100 AS mix_effect
FROM v
