-- Distinct customers with a Completed order on or after the latest order date minus 90 days.
WITH m AS (SELECT max(order_date) AS as_of FROM sales_orders)
SELECT m.as_of,
       (SELECT count(DISTINCT customer_id) FROM sales_orders
        WHERE status = 'Completed' AND order_date >= m.as_of - INTERVAL 90 DAY) AS active_customers_90d
FROM m
