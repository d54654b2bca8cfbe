WITH outcomes (table_name, outcome) AS (
    SELECT 'raw_customers', CASE
        WHEN customer_id IS NULL THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY customer_id) = 1 THEN 'kept'
        ELSE 'duplicate'
    END FROM raw_customers
    UNION ALL
    SELECT 'raw_products', CASE
        WHEN unit_price IS NULL OR unit_price <= 0 THEN 'invalid_price'
        WHEN row_number() OVER (PARTITION BY product_id, unit_price > 0) = 1 THEN 'kept'
        ELSE 'duplicate'
    END FROM priced_products
),
reported (table_name, outcome) AS (
    SELECT 'raw_customers', unnest(['null_key', 'kept', 'duplicate'])
    UNION ALL SELECT 'raw_products', unnest(['invalid_price', 'kept', 'duplicate'])
)
SELECT table_name, outcome, count(outcomes.outcome) AS row_count
FROM reported LEFT JOIN outcomes USING (table_name, outcome) GROUP BY ALL
