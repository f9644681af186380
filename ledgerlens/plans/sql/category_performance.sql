-- Category totals of the net fact.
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
c AS (
  SELECT category, CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit, CAST(sum(quantity) AS BIGINT) AS units_sold
  FROM fact GROUP BY category)
SELECT category, revenue, gross_profit,
       CASE WHEN revenue <> 0 THEN
         CAST(sign(gross_profit) * sign(revenue) *
              ((20000 * abs(CAST(gross_profit * 100 AS HUGEINT)) + abs(CAST(revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS margin_pct,
       units_sold
FROM c
