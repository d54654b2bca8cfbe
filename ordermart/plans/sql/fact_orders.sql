SELECT order_item_id, order_id, customer_id, product_id, order_date, quantity, unit_price, line_total FROM sales_lines
