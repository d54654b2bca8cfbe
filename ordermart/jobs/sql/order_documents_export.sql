WITH numbered AS (
    SELECT *,
        count(*) OVER (PARTITION BY order_id) AS listed,
        row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, product_id, quantity, unit_price) AS place
    FROM raw_order_items
)
SELECT latest_orders.*, coalesce(listed, 0)::INTEGER AS line_count, coalesce(place, 0)::INTEGER AS line_number,
    order_item_id, product_id, quantity, unit_price
FROM latest_orders LEFT JOIN numbered USING (order_id)
