-- Monthly revenue against the mean of the up to three previous sales months.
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
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY 1),
w AS (
  SELECT month, revenue,
         CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) * 100 AS HUGEINT) AS s,
         count(revenue) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n
  FROM m),
x AS (SELECT *, CAST(revenue * 100 AS HUGEINT) * n - s AS diff FROM w)
SELECT month, revenue,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END AS prior_3m_avg,
       CASE WHEN n > 0 AND s <> 0 THEN
         CAST(sign(diff) * sign(s) * ((20000 * abs(diff) + abs(s)) // (2 * abs(s))) AS DOUBLE) / 100 END AS lift_pct
FROM x
