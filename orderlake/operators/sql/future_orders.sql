SELECT * FROM clean_orders WHERE order_date > TIMESTAMP '2026-01-01 00:00:00'
