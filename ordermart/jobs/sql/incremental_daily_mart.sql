WITH flagged AS (
    SELECT order_day,
        arrival = greatest((SELECT max(extract_date) FROM raw_orders), (SELECT max(extract_date) FROM raw_order_items)) AS is_new
    FROM sales_lines
),
actions AS (
    SELECT order_day, CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
    FROM flagged GROUP BY order_day
)
SELECT daily_sales.*, action FROM daily_sales JOIN actions ON daily_sales.order_day IS NOT DISTINCT FROM actions.order_day
