WITH latest_lines AS (
    SELECT * FROM valued_lines WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY extract_date DESC, order_id, product_id, quantity, unit_price
    ) = 1
)
SELECT order_item_id, order_id, customer_id, product_id, order_date, quantity, unit_price, line_total
FROM latest_lines JOIN latest_orders USING (order_id)
WHERE order_status = 'completed'
