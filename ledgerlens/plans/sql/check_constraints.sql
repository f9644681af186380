-- Violations of declared keys, references, not-null, length and domain constraints.
SELECT 'shop_customers' AS "table", 'pk' AS "constraint", count(*) - count(DISTINCT customer_id) AS violations FROM shop_customers
UNION ALL SELECT 'products', 'pk', count(*) - count(DISTINCT product_id) FROM products
UNION ALL SELECT 'sales_orders', 'pk', count(*) - count(DISTINCT order_id) FROM sales_orders
UNION ALL SELECT 'order_lines', 'pk', count(*) - count(DISTINCT order_item_id) FROM order_lines
UNION ALL SELECT 'daily_funnel', 'pk', count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, channel FROM daily_funnel WHERE date IS NOT NULL AND channel IS NOT NULL)) FROM daily_funnel
UNION ALL SELECT 'subscribers', 'pk', count(*) - count(DISTINCT customer_id) FROM subscribers
UNION ALL SELECT 'billing_transactions', 'pk', count(*) - count(DISTINCT transaction_id) FROM billing_transactions
UNION ALL SELECT 'shipments', 'pk', count(*) - count(DISTINCT shipment_id) FROM shipments
UNION ALL SELECT 'sales_orders', 'fk_customer_id', count(*) FROM sales_orders o
  WHERE o.customer_id IS NOT NULL AND o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'order_lines', 'fk_order_id', count(*) FROM order_lines l
  WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_lines', 'fk_product_id', count(*) FROM order_lines l
  WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'billing_transactions', 'fk_customer_id', count(*) FROM billing_transactions t
  WHERE t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'shipments', 'status_domain', count(*) FILTER (WHERE status NOT IN ('On-time', 'Late', 'Failed')) FROM shipments
UNION ALL SELECT 'shop_customers', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_id))) AS 'not_null_\0' FROM shop_customers) ON COLUMNS(*))
UNION ALL SELECT 'shop_customers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(customer_id) > 16) AS length_customer_id FROM shop_customers) ON COLUMNS(*))
UNION ALL SELECT 'shop_customers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(country) > 64) AS length_country FROM shop_customers) ON COLUMNS(*))
UNION ALL SELECT 'shop_customers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(region) > 32) AS length_region, count(*) FILTER (length(segment) > 32) AS length_segment FROM shop_customers) ON COLUMNS(*))
UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (product_id))) AS 'not_null_\0' FROM products) ON COLUMNS(*))
UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT count(*) FILTER (length(product_id) > 16) AS length_product_id FROM products) ON COLUMNS(*))
UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT count(*) FILTER (length(product_name) > 64) AS length_product_name FROM products) ON COLUMNS(*))
UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT count(*) FILTER (length(category) > 32) AS length_category FROM products) ON COLUMNS(*))
UNION ALL SELECT 'sales_orders', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (order_id, customer_id))) AS 'not_null_\0' FROM sales_orders) ON COLUMNS(*))
UNION ALL SELECT 'sales_orders', * FROM (UNPIVOT (SELECT count(*) FILTER (length(order_id) > 16) AS length_order_id, count(*) FILTER (length(customer_id) > 16) AS length_customer_id, count(*) FILTER (length(status) > 16) AS length_status FROM sales_orders) ON COLUMNS(*))
UNION ALL SELECT 'sales_orders', * FROM (UNPIVOT (SELECT count(*) FILTER (length(channel) > 32) AS length_channel FROM sales_orders) ON COLUMNS(*))
UNION ALL SELECT 'order_lines', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (order_item_id, order_id, product_id))) AS 'not_null_\0' FROM order_lines) ON COLUMNS(*))
UNION ALL SELECT 'order_lines', * FROM (UNPIVOT (SELECT count(*) FILTER (length(order_id) > 16) AS length_order_id, count(*) FILTER (length(product_id) > 16) AS length_product_id FROM order_lines) ON COLUMNS(*))
UNION ALL SELECT 'daily_funnel', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (date, channel))) AS 'not_null_\0' FROM daily_funnel) ON COLUMNS(*))
UNION ALL SELECT 'daily_funnel', * FROM (UNPIVOT (SELECT count(*) FILTER (length(channel) > 32) AS length_channel FROM daily_funnel) ON COLUMNS(*))
UNION ALL SELECT 'subscribers', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_id))) AS 'not_null_\0' FROM subscribers) ON COLUMNS(*))
UNION ALL SELECT 'subscribers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(customer_id) > 16) AS length_customer_id, count(*) FILTER (length(plan) > 16) AS length_plan FROM subscribers) ON COLUMNS(*))
UNION ALL SELECT 'subscribers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(country) > 8) AS length_country FROM subscribers) ON COLUMNS(*))
UNION ALL SELECT 'subscribers', * FROM (UNPIVOT (SELECT count(*) FILTER (length(acq_channel) > 32) AS length_acq_channel FROM subscribers) ON COLUMNS(*))
UNION ALL SELECT 'billing_transactions', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (transaction_id, customer_id))) AS 'not_null_\0' FROM billing_transactions) ON COLUMNS(*))
UNION ALL SELECT 'billing_transactions', * FROM (UNPIVOT (SELECT count(*) FILTER (length(customer_id) > 16) AS length_customer_id, count(*) FILTER (length(plan) > 16) AS length_plan FROM billing_transactions) ON COLUMNS(*))
UNION ALL SELECT 'billing_transactions', * FROM (UNPIVOT (SELECT count(*) FILTER (length(type) > 32) AS length_type FROM billing_transactions) ON COLUMNS(*))
UNION ALL SELECT 'shipments', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (shipment_id, delivery_date))) AS 'not_null_\0' FROM shipments) ON COLUMNS(*))
UNION ALL SELECT 'shipments', * FROM (UNPIVOT (SELECT count(*) FILTER (length(shipment_id) > 16) AS length_shipment_id, count(*) FILTER (length(order_id) > 16) AS length_order_id, count(*) FILTER (length(warehouse_id) > 16) AS length_warehouse_id, count(*) FILTER (length(status) > 16) AS length_status FROM shipments) ON COLUMNS(*))
UNION ALL SELECT 'shipments', * FROM (UNPIVOT (SELECT count(*) FILTER (length(warehouse_city) > 64) AS length_warehouse_city FROM shipments) ON COLUMNS(*))
UNION ALL SELECT 'shipments', * FROM (UNPIVOT (SELECT count(*) FILTER (length(region) > 32) AS length_region, count(*) FILTER (length(carrier) > 32) AS length_carrier, count(*) FILTER (length(product_line) > 32) AS length_product_line FROM shipments) ON COLUMNS(*))
