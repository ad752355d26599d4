, cells AS (
    SELECT 'customers' AS table_name, column_name, value FROM (FROM (SELECT customer_id, customer_name, email, registration_date, customer_type FROM customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
    UNION ALL
    SELECT 'products', column_name, value FROM (FROM (SELECT product_id, product_name, category, subcategory, cost_price FROM products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
    UNION ALL
    SELECT 'shop_orders', column_name, value FROM (FROM (SELECT * EXCLUDE (received_at) FROM shop_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
    UNION ALL
    SELECT 'order_items', column_name, value FROM (FROM (SELECT * EXCLUDE (received_at) FROM order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(regexp_replace(value, '\p{Nd}', '9', 'g'), '\p{Lu}+', 'A', 'g'), '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+', 'a', 'g') AS layout,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values, min(value) AS example
FROM cells GROUP BY ALL
ORDER BY table_name, column_name, layout NULLS FIRST
