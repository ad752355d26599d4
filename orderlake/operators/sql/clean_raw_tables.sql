, counters AS (
    SELECT 1 AS position, 'missing_customer_id' AS metric,
           (SELECT count(*) FROM shop_orders WHERE customer_id IS NULL OR regexp_full_match(customer_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS value
    UNION ALL SELECT 2, 'unparseable_order_date', (SELECT count(*) FROM clean_orders WHERE order_date IS NULL)
    UNION ALL SELECT 3, 'product_names_normalized',
           (SELECT count(*) FROM named_products WHERE raw_product_name IS DISTINCT FROM product_name)
    UNION ALL SELECT 4, 'invalid_emails',
           (SELECT count(*) FROM customers WHERE email IS NULL OR NOT regexp_full_match(email, '[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\.[^@\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))
    UNION ALL SELECT 5, 'invalid_order_references',
           (SELECT count(*) FROM order_items i WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
    UNION ALL SELECT 6, 'negative_quantities', (SELECT count(*) FROM item_numbers WHERE q_num < 0)
    UNION ALL SELECT 7, 'zero_quantities', (SELECT count(*) FROM item_numbers WHERE q_num = 0)
    UNION ALL SELECT 8, 'discounts_over_100', (SELECT count(*) FROM item_numbers WHERE d_num > 100)
)
SELECT CAST(position AS INTEGER) AS position, metric, CAST(value AS BIGINT) AS value FROM counters ORDER BY position
