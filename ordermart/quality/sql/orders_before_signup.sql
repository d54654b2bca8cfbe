SELECT customer_id, signup_date, count(DISTINCT order_id) AS early_orders, min(order_day) AS first_order_day,
    (signup_date - first_order_day)::INTEGER AS days_early
FROM dated_orders JOIN clean_customers USING (customer_id)
WHERE order_id IS NOT NULL AND order_day < signup_date
GROUP BY customer_id, signup_date
