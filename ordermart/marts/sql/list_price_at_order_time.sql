WITH prices AS (
    SELECT product_id, make_timestamp(epoch_us(changed_at)) AS since, CASE WHEN change_type != 'delete' THEN unit_price END AS price
    FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT order_item_id, sale.product_id, order_date, sale.unit_price,
    CASE WHEN since IS NOT NULL THEN price WHEN order_date IS NOT NULL THEN listed.unit_price::DOUBLE END AS list_price
FROM sales_lines sale
ASOF LEFT JOIN prices ON sale.product_id = prices.product_id AND order_date >= since
LEFT JOIN clean_products listed ON sale.product_id = listed.product_id
