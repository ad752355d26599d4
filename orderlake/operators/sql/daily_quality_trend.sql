, od AS (
    SELECT CAST(r.received_at AS DATE) AS received_day,
           count(*) AS orders_landed,
           count(*) FILTER (WHERE r.customer_id IS NULL OR regexp_full_match(r.customer_id, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS orders_missing_customer,
           count(*) FILTER (WHERE r.parsed_order_date IS NULL) AS orders_bad_date
    FROM parsed_orders r
    GROUP BY 1
), idy AS (
    SELECT CAST(n.received_at AS DATE) AS received_day,
           count(*) AS items_landed,
           count(*) FILTER (WHERE n.order_id IS NULL OR n.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS items_orphan,
           count(*) FILTER (WHERE q_num < 0) AS items_negative_qty,
           count(*) FILTER (WHERE q_num = 0) AS items_zero_qty,
           count(*) FILTER (WHERE d_num > 100) AS items_over_discount
    FROM item_numbers n
    GROUP BY 1
)
SELECT coalesce(od.received_day, idy.received_day) AS received_day,
       CAST(coalesce(orders_landed, 0) AS BIGINT) AS orders_landed,
       CAST(coalesce(orders_missing_customer, 0) AS BIGINT) AS orders_missing_customer,
       CAST(coalesce(orders_bad_date, 0) AS BIGINT) AS orders_bad_date,
       CAST(coalesce(items_landed, 0) AS BIGINT) AS items_landed,
       CAST(coalesce(items_orphan, 0) AS BIGINT) AS items_orphan,
       CAST(coalesce(items_negative_qty, 0) AS BIGINT) AS items_negative_qty,
       CAST(coalesce(items_zero_qty, 0) AS BIGINT) AS items_zero_qty,
       CAST(coalesce(items_over_discount, 0) AS BIGINT) AS items_over_discount
FROM od FULL OUTER JOIN idy ON od.received_day = idy.received_day
ORDER BY 1
