-- Share of products, revenue and buyers per category, unsold categories included.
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
c AS (SELECT category, count(*) AS n, (SELECT count(*) FROM products) AS tn FROM products GROUP BY category),
s AS (SELECT category, CAST(sum(gross_revenue) * 100 AS HUGEINT) AS rev, count(DISTINCT customer_id) AS cust FROM fact GROUP BY category),
t AS (SELECT CAST(sum(gross_revenue) * 100 AS HUGEINT) AS trev, count(DISTINCT customer_id) AS tcust FROM fact),
g AS (SELECT c.*, coalesce(rev, 0) AS rev, coalesce(cust, 0) AS cust, trev, tcust FROM c LEFT JOIN s USING (category), t)
SELECT category, n AS products, CAST((20000 * n + tn) // (2 * tn) AS DOUBLE) / 100 AS product_share_pct,
       CAST(rev AS DECIMAL(38,2)) / 100 AS revenue,
       CASE WHEN trev <> 0 THEN CAST(sign(rev) * sign(trev) * ((20000 * abs(rev) + abs(trev)) // (2 * abs(trev))) AS DOUBLE) / 100 END AS revenue_share_pct,
       CAST(sign(rev) * ((2 * abs(rev) + n) // (2 * n)) AS DOUBLE) / 100 AS revenue_per_product,
       CASE WHEN tcust > 0 THEN CAST((20000 * cust + tcust) // (2 * tcust) AS DOUBLE) / 100 END AS customer_share_pct,
       CASE WHEN trev <> 0 AND cust > 0 THEN
         CAST(sign(rev) * sign(trev) * ((200 * abs(rev * tcust) + abs(cust * trev)) // (2 * abs(cust * trev))) AS DOUBLE) / 100 END AS mix_index
FROM g
