WITH records AS (
    SELECT * FROM drop_records WHERE file_path IN (SELECT min(file_path) FROM drop_files GROUP BY dataset, content)
),
sales AS (
    SELECT order_id, instant::DATE AS order_day, line.quantity * try_cast(line.unit_price::VARCHAR AS DECIMAL(24, 8)) AS amount
    FROM records line JOIN records sale USING (order_id) LEFT JOIN iso_texts ON sale.order_date = text
    WHERE line.dataset = 'order_items' AND sale.dataset = 'orders' AND sale.order_status = 'completed'
)
SELECT order_day, count(DISTINCT order_id) AS num_orders, sum(amount)::DOUBLE AS total_revenue,
    sign(sum(amount)) * (floor(abs(sum(amount)) * 200 + count(amount))::HUGEINT // (2 * count(amount))) / 100 AS avg_line_value
FROM sales GROUP BY order_day
