WITH closed_accounts AS (
    SELECT customer_id FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
)
SELECT order_item_id, order_id, CASE WHEN closed.customer_id IS NULL THEN sales_lines.customer_id END AS customer_id,
    product_id, order_date, quantity, unit_price, line_total
FROM sales_lines LEFT JOIN closed_accounts AS closed ON sales_lines.customer_id = closed.customer_id
