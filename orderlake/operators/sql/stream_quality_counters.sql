SELECT 'missing_customer_id' AS metric,
       CAST((SELECT count(*) FROM shop_orders WHERE customer_id IS NULL OR regexp_full_match(customer_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS value
UNION ALL SELECT 'unparseable_order_date', CAST((SELECT count(*) FROM clean_orders WHERE order_date IS NULL) AS BIGINT)
UNION ALL SELECT 'invalid_order_references', CAST((SELECT count(*) FROM order_items i WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS BIGINT)
UNION ALL SELECT 'negative_quantities', CAST((SELECT count(*) FROM item_numbers WHERE q_num < 0) AS BIGINT)
UNION ALL SELECT 'zero_quantities', CAST((SELECT count(*) FROM item_numbers WHERE q_num = 0) AS BIGINT)
UNION ALL SELECT 'discounts_over_100', CAST((SELECT count(*) FROM item_numbers WHERE d_num > 100) AS BIGINT)
