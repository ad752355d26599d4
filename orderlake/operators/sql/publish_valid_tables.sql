, valid_orders AS (
    SELECT * FROM O WHERE customer_id IN (SELECT customer_id FROM clean_customers)
), valid_items AS (
    SELECT * FROM I WHERE product_id IN (SELECT product_id FROM P) AND order_id IN (SELECT order_id FROM valid_orders)
)
SELECT 'customers' AS table_name, count(*) AS rows_read, count(*) - count(DISTINCT customer_id) AS rows_repeated, 0 AS rows_rejected,
       (SELECT count(DISTINCT customer_id) FROM clean_customers) AS rows_published FROM customers
UNION ALL
SELECT 'products', count(*), count(*) - count(DISTINCT product_id), 0, count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'shop_orders', count(*), count(*) - count(DISTINCT order_id), (SELECT count(*) FROM O) - (SELECT count(*) FROM valid_orders),
       (SELECT count(*) FROM valid_orders) FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), count(*) - count(DISTINCT item_id), (SELECT count(*) FROM I) - (SELECT count(*) FROM valid_items),
       (SELECT count(*) FROM valid_items) FROM order_items
