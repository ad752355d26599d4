SELECT 'shop_orders' AS table_name, order_id AS row_id, 'bad_date' AS reason, received_at
FROM clean_orders WHERE order_date IS NULL
UNION ALL
SELECT 'shop_orders', o.order_id, 'unknown_customer', o.received_at FROM clean_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items', i.item_id, 'orphan_order', i.received_at FROM clean_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items', i.item_id, 'unknown_product', i.received_at FROM clean_items i
WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'order_items', item_id, 'bad_quantity', received_at FROM clean_items WHERE quantity IS NULL
UNION ALL
SELECT 'order_items', item_id, 'bad_price', received_at FROM clean_items WHERE unit_price IS NULL
