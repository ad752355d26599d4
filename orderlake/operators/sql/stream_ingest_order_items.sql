SELECT DISTINCT * FROM clean_items
