WITH described AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month, category, country, order_id, amount
    FROM sales_lines LEFT JOIN clean_products USING (product_id) LEFT JOIN clean_customers USING (customer_id)
)
SELECT grouping(order_month, category, country)::INTEGER AS rollup_level, order_month, category, country,
    count(*) AS line_count, count(DISTINCT order_id) AS num_orders, sum(amount)::DOUBLE AS revenue
FROM described GROUP BY CUBE (order_month, category, country) HAVING line_count > 0
