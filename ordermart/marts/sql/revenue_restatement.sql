SELECT order_day,
    count(DISTINCT order_id) FILTER (is_old) AS old_orders,
    count(DISTINCT order_id) FILTER (NOT is_old) AS new_orders,
    coalesce(sum(amount) FILTER (is_old), 0)::DOUBLE AS old_revenue,
    coalesce(sum(amount) FILTER (NOT is_old), 0)::DOUBLE AS new_revenue
FROM (
    SELECT true AS is_old, order_id, order_day, amount FROM sales_lines
    UNION ALL SELECT false, order_id, order_day, amount FROM amended_sales_lines
)
GROUP BY order_day
HAVING old_orders != new_orders OR old_revenue != new_revenue
