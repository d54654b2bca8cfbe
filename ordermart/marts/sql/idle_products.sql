SELECT product_id, category, max(order_day) AS last_sale_day,
    ((SELECT max(order_day) FROM sales_lines) - max(order_day))::INTEGER AS idle_days
FROM clean_products LEFT JOIN sales_lines USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, category
HAVING last_sale_day IS NULL OR last_sale_day < (SELECT max(order_day) FROM sales_lines) - 29
