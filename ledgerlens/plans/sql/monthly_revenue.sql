-- Net revenue and profit per month, growth over the previous month that has sales.
WITH li AS (SELECT DISTINCT ON (order_item_id) * FROM order_lines),
o AS (SELECT DISTINCT ON (order_id) * FROM sales_orders),
fact AS (
  SELECT o.order_date,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) AS gross_revenue,
         CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) - CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS gross_profit
  FROM li
  JOIN products p ON li.product_id = p.product_id
  JOIN o ON li.order_id = o.order_id
  JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.status <> 'Cancelled'),
m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(gross_revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(gross_profit) AS DECIMAL(38,2)) AS gross_profit
  FROM fact GROUP BY 1),
g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM m)
SELECT month, revenue, gross_profit, prev_month_revenue,
       CASE WHEN prev_month_revenue <> 0 THEN
         CAST(sign(revenue - prev_month_revenue) *
              ((20000 * abs(CAST((revenue - prev_month_revenue) * 100 AS HUGEINT))
                + abs(CAST(prev_month_revenue * 100 AS HUGEINT)))
               // (2 * abs(CAST(prev_month_revenue * 100 AS HUGEINT)))) AS DOUBLE)
         * sign(prev_month_revenue) / 100 END AS mom_growth_pct
FROM g
