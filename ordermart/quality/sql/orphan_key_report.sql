WITH orphans (problem, key_value, extract_date) AS (
    SELECT 'unknown_customer', customer_id, extract_date FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'unknown_order', order_id, extract_date FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'unknown_product', product_id, extract_date FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'order_without_lines', order_id, extract_date FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
)
SELECT problem, key_value, count(*) AS row_count, min(extract_date) AS first_seen
FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
