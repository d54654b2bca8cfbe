SELECT * FROM (
    SELECT *, CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL THEN 'missing_key'
        WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
        WHEN order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL) THEN 'unknown_order'
        WHEN product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
    END AS reason
    FROM raw_order_items
)
WHERE reason IS NOT NULL
