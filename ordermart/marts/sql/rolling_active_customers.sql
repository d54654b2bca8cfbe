WITH bought AS (
    SELECT DISTINCT customer_id, order_day AS buying_day
    FROM dated_orders WHERE order_status = 'completed' AND customer_id IS NOT NULL AND order_day IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(buying_day), max(buying_day), INTERVAL 1 DAY))::DATE AS order_day FROM bought)
SELECT order_day,
    count(DISTINCT customer_id) FILTER (buying_day = order_day) AS active_1d,
    count(DISTINCT customer_id) FILTER (buying_day > order_day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d
FROM days LEFT JOIN bought ON buying_day BETWEEN order_day - 27 AND order_day
GROUP BY order_day
