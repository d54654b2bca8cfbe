SELECT order_day, count(*) AS line_count, count(DISTINCT order_id) AS num_orders, sum(amount)::DOUBLE AS revenue
FROM sales_lines GROUP BY order_day
