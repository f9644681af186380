-- Integrity counts over stored rows.
SELECT 'orphan_customer' AS "check",
       (SELECT count(*) FROM sales_orders o WHERE o.customer_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)) AS violations
UNION ALL SELECT 'orphan_product',
       (SELECT count(*) FROM order_lines l WHERE l.product_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
UNION ALL SELECT 'orphan_order',
       (SELECT count(*) FROM order_lines l WHERE l.order_id IS NULL
          OR NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = l.order_id))
UNION ALL SELECT 'duplicate_order_id', (SELECT count(*) - count(DISTINCT order_id) FROM sales_orders)
UNION ALL SELECT 'non_positive_quantity', (SELECT count(*) FROM order_lines WHERE quantity <= 0)
UNION ALL SELECT 'negative_revenue',
       (SELECT count(*) FROM order_lines l JOIN products p ON l.product_id = p.product_id
        WHERE l.quantity * p.unit_price < 0)
