SELECT * FROM clean_items
