SELECT item_id, order_id, product_id, rev FROM IR
