-- Mean per-order revenue over qualifying orders with at least one priced line.
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
per_order AS (
  SELECT li.order_id, sum(CAST(li.quantity * p.unit_price AS DECIMAL(21,2))) AS revenue
  FROM li JOIN products p ON li.product_id = p.product_id
  JOIN o ON li.order_id = o.order_id
  WHERE o.status = 'Completed'
  GROUP BY li.order_id),
t AS (SELECT CAST(sum(revenue) * 100 AS HUGEINT) AS cents, count(*) AS orders FROM per_order)
SELECT CASE WHEN orders > 0 THEN
         CAST(sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) AS DOUBLE) / 100 END AS aov,
       orders
FROM t
