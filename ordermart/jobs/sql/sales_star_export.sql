SELECT order_item_id, order_id, customer_id, product_id, order_day, quantity, line_total, country, product_name, category,
    clean_products.unit_price AS catalog_price
FROM sales_lines LEFT JOIN clean_customers USING (customer_id) LEFT JOIN clean_products USING (product_id)
