-- Rows and columns of each landing table, every stored row counted.
SELECT 'shop_customers' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM shop_customers
UNION ALL SELECT 'products' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM products
UNION ALL SELECT 'sales_orders' AS "table", count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM sales_orders
UNION ALL SELECT 'order_lines' AS "table", count(*) AS rows, CAST(4 AS INTEGER) AS columns FROM order_lines
UNION ALL SELECT 'daily_funnel' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM daily_funnel
UNION ALL SELECT 'subscribers' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM subscribers
UNION ALL SELECT 'billing_transactions' AS "table", count(*) AS rows, CAST(6 AS INTEGER) AS columns FROM billing_transactions
UNION ALL SELECT 'shipments' AS "table", count(*) AS rows, CAST(15 AS INTEGER) AS columns FROM shipments
UNION ALL SELECT 'shipment_feed' AS "table", count(*) AS rows, CAST(17 AS INTEGER) AS columns FROM shipment_feed
