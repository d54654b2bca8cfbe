SELECT order_day, count(DISTINCT order_id) AS num_orders,
    count(DISTINCT order_id) FILTER (order_status = 'completed') AS completed,
    count(DISTINCT order_id) FILTER (order_status = 'cancelled') AS cancelled,
    count(DISTINCT order_id) FILTER (order_status = 'returned') AS returned,
    count(DISTINCT order_id) FILTER (coalesce(order_status, '') NOT IN ('completed', 'cancelled', 'returned')) AS other_status,
    cancelled / num_orders AS cancel_rate,
    returned / num_orders AS return_rate
FROM dated_orders WHERE order_id IS NOT NULL GROUP BY order_day
