WITH order_values AS (
    SELECT order_id, coalesce(sum(amount), 0) AS order_value FROM valued_lines GROUP BY order_id
),
opening AS (
    SELECT order_id, order_day, count(*)::INTEGER AS copies FROM dated_orders WHERE order_status = 'completed' GROUP BY ALL
),
changes AS (
    SELECT DISTINCT order_id, change_id, changed_at, CASE WHEN change_type != 'delete' THEN order_status END AS status,
        (status IS NOT DISTINCT FROM 'completed')::INTEGER AS weight
    FROM order_updates
),
steps AS (
    SELECT *, weight - coalesce(
        lag(weight) OVER (PARTITION BY order_id ORDER BY changed_at, change_id),
        (SELECT sum(copies)::INTEGER FROM opening WHERE opening.order_id = changes.order_id),
        0
    ) AS step
    FROM changes
)
SELECT order_id, NULL::BIGINT AS change_id, order_day AS booking_day, 'sale' AS entry_type,
    (copies * order_value)::DOUBLE AS amount
FROM opening JOIN order_values USING (order_id)
UNION ALL
SELECT order_id, change_id, make_timestamp(epoch_us(changed_at))::DATE,
    CASE WHEN step > 0 THEN 'sale' WHEN status = 'returned' THEN 'return' WHEN status = 'cancelled' THEN 'cancellation'
        ELSE 'correction' END,
    (step * order_value)::DOUBLE
FROM steps JOIN order_values USING (order_id)
WHERE step != 0
