WITH gaps AS (
    SELECT customer_id, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
    FROM (SELECT DISTINCT customer_id, order_day FROM sales_lines WHERE order_day IS NOT NULL)
)
SELECT customer_id, country, count(DISTINCT order_id) AS num_orders, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    min(order_day) AS first_day, max(order_day) AS last_day, median_gap_days
FROM clean_customers
LEFT JOIN sales_lines USING (customer_id)
LEFT JOIN (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL) USING (customer_id)
GROUP BY ALL
