WITH keyed (table_name, key_value, other_values) AS (
    SELECT 'raw_customers', customer_id, [first_name, last_name, email, country, signup_date] FROM raw_customers
    UNION ALL SELECT 'raw_products', product_id, [product_name, category, unit_price::VARCHAR] FROM raw_products
    UNION ALL SELECT 'raw_orders', order_id, [customer_id, order_date, order_status] FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_item_id, [order_id, product_id, quantity::VARCHAR, unit_price::VARCHAR] FROM raw_order_items
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT other_values) AS version_count, version_count > 1 AS conflicting
FROM keyed WHERE key_value IS NOT NULL GROUP BY table_name, key_value HAVING row_count > 1
