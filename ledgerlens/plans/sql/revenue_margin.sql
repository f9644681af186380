-- Net revenue, profit and margin over lines of existing non-cancelled orders (customer not checked).
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
t AS (
  SELECT CAST(coalesce(sum(CAST(li.quantity * p.unit_price AS DECIMAL(21,2))), 0) AS DECIMAL(38,2)) AS net_revenue,
         CAST(coalesce(sum(CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) - CAST(li.quantity * p.unit_cost AS DECIMAL(21,2))), 0) AS DECIMAL(38,2)) AS gross_profit
  FROM li JOIN products p ON li.product_id = p.product_id
  JOIN o ON li.order_id = o.order_id
  WHERE o.status <> 'Cancelled')
SELECT net_revenue, gross_profit,
       CASE WHEN net_revenue <> 0 THEN
         CAST(sign(gross_profit) * sign(net_revenue) *
              ((20000 * abs(CAST(gross_profit * 100 AS HUGEINT)) + abs(CAST(net_revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(net_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS gross_margin_pct
FROM t
