, pk AS (
    SELECT 'customers' AS table_name, count(*) AS n FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1)
    UNION ALL SELECT 'products', count(*) FROM (SELECT product_id FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1)
    UNION ALL SELECT 'shop_orders', count(*) FROM (SELECT order_id FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1)
    UNION ALL SELECT 'order_items', count(*) FROM (SELECT item_id FROM order_items GROUP BY item_id HAVING item_id IS NULL OR count(*) > 1)
), fk AS (
    SELECT 'shop_orders' AS table_name, count(*) AS n FROM clean_orders o
    WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
    UNION ALL
    SELECT 'order_items', count(*) FROM order_items i
    WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
    UNION ALL
    SELECT 'order_items', count(*) FROM order_items i
    WHERE i.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
), v AS (
    SELECT table_name, sum(n) AS violations FROM (SELECT * FROM pk UNION ALL SELECT * FROM fk) GROUP BY 1
), sizes AS (
    SELECT 'customers' AS table_name, count(*) AS n FROM clean_customers
    UNION ALL SELECT 'products', count(*) FROM clean_products
    UNION ALL SELECT 'shop_orders', count(*) FROM clean_orders
    UNION ALL SELECT 'order_items', count(*) FROM clean_items
), total AS (
    SELECT sum(violations) AS t FROM v
)
SELECT s.table_name, total.t = 0 AS published,
       CAST(CASE WHEN total.t = 0 THEN s.n ELSE 0 END AS BIGINT) AS rows_written,
       CAST(coalesce(v.violations, 0) AS BIGINT) AS violations
FROM sizes s LEFT JOIN v ON v.table_name = s.table_name, total
