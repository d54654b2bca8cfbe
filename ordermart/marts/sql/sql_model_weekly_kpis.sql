SELECT date_trunc('week', order_day)::DATE AS week_start, count(DISTINCT order_id) AS num_orders,
    count(DISTINCT customer_id) AS num_customers, sum(amount)::DOUBLE AS revenue, revenue / num_orders AS avg_order_value
FROM sales_lines GROUP BY week_start
