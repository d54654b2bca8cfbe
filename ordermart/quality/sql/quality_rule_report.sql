WITH counts AS (
    SELECT 'raw_customers' AS table_name, count(*) AS checked_rows, count(*) - count(customer_id) AS key_present,
        count(customer_id) - count(DISTINCT customer_id) AS key_unique, count(*) - count(instant) AS date_valid
    FROM raw_customers LEFT JOIN iso_texts ON signup_date = text
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS checked_rows, count(*) - count(product_id) AS key_present,
        count(product_id) - count(DISTINCT product_id) AS key_unique, count(*) - count(*) FILTER (unit_price > 0) AS price_positive
    FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_orders' AS table_name, count(*) AS checked_rows, count(*) - count(order_id) AS key_present,
        count(order_id) - count(DISTINCT order_id) AS key_unique, count(*) - count(order_date) AS date_valid,
        count(*) - count(*) FILTER (order_status IN ('completed', 'cancelled', 'returned')) AS status_known
    FROM dated_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS table_name, count(*) AS checked_rows, count(*) - count(order_item_id) AS key_present,
        count(order_item_id) - count(DISTINCT order_item_id) AS key_unique,
        count(*) - count(*) FILTER (unit_price > 0) AS price_positive,
        count(*) - count(*) FILTER (quantity > 0) AS quantity_positive
    FROM raw_order_items
)
SELECT table_name, rule, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM counts
UNPIVOT (failed_rows FOR rule IN (key_present, key_unique, date_valid, price_positive, status_known, quantity_positive))
