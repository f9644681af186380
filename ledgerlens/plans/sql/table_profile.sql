-- Rows, columns and date range of each landing table.
SELECT 'shop_customers' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns, min(signup_date) AS min_date, max(signup_date) AS max_date FROM shop_customers
UNION ALL SELECT 'products' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date FROM products
UNION ALL SELECT 'sales_orders' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns, min(order_date) AS min_date, max(order_date) AS max_date FROM sales_orders
UNION ALL SELECT 'order_lines' AS "table", count(*) AS rows, CAST(4 AS INTEGER) AS columns, CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date FROM order_lines
UNION ALL SELECT 'daily_funnel' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns, min(date) AS min_date, max(date) AS max_date FROM daily_funnel
UNION ALL SELECT 'subscribers' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns, min(signup_date) AS min_date, max(signup_date) AS max_date FROM subscribers
UNION ALL SELECT 'billing_transactions' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns, min(transaction_date) AS min_date, max(transaction_date) AS max_date FROM billing_transactions
UNION ALL SELECT 'shipments' AS "table", count(*) AS rows, CAST(15 AS INTEGER) AS columns, min(order_date) AS min_date, max(order_date) AS max_date FROM shipments
UNION ALL SELECT 'shipment_feed' AS "table", count(*) AS rows, CAST(17 AS INTEGER) AS columns, min(order_date) AS min_date, max(order_date) AS max_date FROM shipment_feed
