WITH typed AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'guest'
        WHEN order_day = min(order_day) OVER (PARTITION BY customer_id) THEN 'new'
        ELSE 'returning'
    END AS customer_type
    FROM sales_lines WHERE order_day IS NOT NULL
)
SELECT order_day, customer_type, count(DISTINCT customer_id) AS num_customers, count(DISTINCT order_id) AS num_orders,
    sum(amount)::DOUBLE AS revenue
FROM typed GROUP BY ALL
