SELECT DISTINCT * FROM clean_orders
