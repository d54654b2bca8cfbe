SELECT file_path, order_item_id, order_id, product_id, quantity, unit_price FROM drop_records WHERE dataset = 'order_items'
