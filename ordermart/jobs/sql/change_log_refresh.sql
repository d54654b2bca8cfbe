WITH latest_customer_changes AS (
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
),
amended_customers AS (
    SELECT customer_id FROM clean_customers ANTI JOIN latest_customer_changes USING (customer_id)
    UNION ALL SELECT customer_id FROM latest_customer_changes WHERE change_type != 'delete'
),
days AS (
    SELECT sum(amount) AS revenue FROM amended_sales_lines GROUP BY order_day
),
best_sellers AS (
    SELECT sum(amount) AS revenue FROM amended_sales_lines JOIN amended_products USING (product_id)
    GROUP BY product_id ORDER BY revenue DESC NULLS LAST LIMIT 10
)
SELECT 'lake' AS store, 'fact_orders' AS table_name, count(*) AS row_count, sum(amount)::DOUBLE AS control_total
FROM amended_sales_lines
UNION ALL SELECT 'lake', 'dim_customer', count(*), NULL FROM amended_customers
UNION ALL SELECT 'lake', 'dim_product', count(*), sum(unit_price) FROM amended_products
UNION ALL SELECT 'warehouse', 'daily_revenue_mart', count(*), sum(revenue) FROM days
UNION ALL SELECT 'warehouse', 'top_products_mart', count(*), sum(revenue) FROM best_sellers
UNION ALL SELECT 'warehouse', 'dim_customer', count(*), NULL FROM amended_customers
