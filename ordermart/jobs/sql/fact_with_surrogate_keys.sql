WITH customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM (SELECT customer_id FROM clean_customers UNION SELECT customer_id FROM sales_lines)
    WHERE customer_id IS NOT NULL
),
product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key
    FROM (SELECT product_id FROM clean_products UNION SELECT product_id FROM sales_lines)
    WHERE product_id IS NOT NULL
)
SELECT order_item_id, order_id, coalesce(customer_key, 0) AS customer_key, coalesce(product_key, 0) AS product_key,
    order_date, quantity, unit_price, line_total
FROM sales_lines LEFT JOIN customer_keys USING (customer_id) LEFT JOIN product_keys USING (product_id)
