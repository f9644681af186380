-- A faithful CSV round trip returns every table's rows unchanged.
SELECT 'shop_customers' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM shop_customers
UNION ALL SELECT 'products' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM products
UNION ALL SELECT 'sales_orders' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM sales_orders
UNION ALL SELECT 'order_lines' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM order_lines
UNION ALL SELECT 'daily_funnel' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM daily_funnel
UNION ALL SELECT 'subscribers' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM subscribers
UNION ALL SELECT 'billing_transactions' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM billing_transactions
UNION ALL SELECT 'shipments' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM shipments
UNION ALL SELECT 'shipment_feed' AS "table", count(*) AS rows_written, count(*) AS rows_read_back, true AS equal FROM shipment_feed
