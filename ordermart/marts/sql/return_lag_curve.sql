WITH dated_changes AS (
    SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS change_day FROM order_updates
),
placed AS (
    SELECT order_id, min(order_day) AS order_day, (SELECT max(change_day) FROM dated_changes) AS last_day
    FROM dated_orders WHERE order_status = 'completed' AND order_id IS NOT NULL GROUP BY order_id
),
first_returns AS (
    SELECT order_id, min(change_day) AS return_day
    FROM dated_changes WHERE order_status = 'returned' AND change_type != 'delete' GROUP BY order_id
),
aged AS (
    SELECT greatest(coalesce(return_day, last_day) - order_day, 0)::INTEGER AS age_days, return_day
    FROM placed LEFT JOIN first_returns USING (order_id) WHERE order_day <= last_day
),
steps AS (
    SELECT age_days, (SELECT count(*) FROM aged AS older WHERE older.age_days >= aged.age_days) AS orders_at_risk,
        count(*) AS "returns"
    FROM aged WHERE return_day IS NOT NULL GROUP BY age_days
)
SELECT *, 1 - product(1 - "returns" / orders_at_risk) OVER (ORDER BY age_days) AS returned_share FROM steps
