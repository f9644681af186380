-- Distinct order lines with a catalogue product, priced.
SELECT li.order_item_id, li.order_id, li.product_id, li.quantity, p.unit_price, p.unit_cost,
       CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) AS gross_revenue,
       CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS cost,
       CAST(li.quantity * p.unit_price AS DECIMAL(21,2)) - CAST(li.quantity * p.unit_cost AS DECIMAL(21,2)) AS gross_profit
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines) li
JOIN products p ON li.product_id = p.product_id
