SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM clean_customers
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM clean_products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM clean_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM clean_items
