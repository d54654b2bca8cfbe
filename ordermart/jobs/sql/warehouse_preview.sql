SELECT order_day, num_orders, total_revenue, avg_line_value FROM daily_sales ORDER BY order_day NULLS FIRST LIMIT 5
