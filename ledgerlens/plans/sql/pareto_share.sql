-- Revenue share of the top fifth of customers (ties by customer id).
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
pc AS (SELECT customer_id, sum(gross_revenue) AS revenue FROM fact GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rn FROM pc),
n AS (SELECT count(*) AS customers, CAST(floor(count(*) * 2 / 10) AS BIGINT) AS top_customers, sum(revenue) AS total FROM pc),
s AS (SELECT coalesce(sum(revenue), 0) AS top_rev FROM r, n WHERE r.rn <= n.top_customers)
SELECT customers, top_customers,
       CASE WHEN total <> 0 THEN
         CAST(sign(top_rev) * sign(total) *
              ((20000 * abs(CAST(top_rev * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
               // (2 * abs(CAST(total * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct
FROM n, s
