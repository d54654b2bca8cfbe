WITH dated AS (
    SELECT *, coalesce(product_id IS NOT NULL AND quantity > 0 AND amount > 0, false) AS is_sound
    FROM sales_lines WHERE order_day IS NOT NULL
),
monthly AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month, product_id, sum(quantity) FILTER (is_sound) AS units,
        sum(amount) FILTER (is_sound) AS amount, sum(amount) FILTER (NOT is_sound) AS other
    FROM dated
    GROUP BY ALL
),
month_before AS (
    SELECT (order_month + INTERVAL 1 MONTH)::DATE AS order_month, product_id, units AS old_units, amount AS old_amount,
        other AS old_other
    FROM monthly
),
compared AS (
    SELECT *, ((old_amount * 100000000)::HUGEINT * (units - old_units) // (old_units * 1000000))::BIGINT * 0.01 AS volume
    FROM monthly FULL JOIN month_before USING (order_month, product_id)
    WHERE order_month <= (SELECT max(order_day) FROM dated)
)
SELECT order_month, category,
    (coalesce(sum(old_amount), 0) + coalesce(sum(old_other), 0))::DOUBLE AS previous_revenue,
    coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
    coalesce(sum(amount - old_amount - volume), 0)::DOUBLE AS price_effect,
    coalesce(sum(amount) FILTER (old_amount IS NULL), 0)::DOUBLE AS new_products,
    coalesce(-sum(old_amount) FILTER (amount IS NULL), 0)::DOUBLE AS lost_products,
    (coalesce(sum(other), 0) - coalesce(sum(old_other), 0))::DOUBLE AS adjustments,
    (coalesce(sum(amount), 0) + coalesce(sum(other), 0))::DOUBLE AS revenue,
    (SELECT min(order_day) FROM dated) <= order_month - INTERVAL 1 MONTH
        AND last_day(order_month) <= (SELECT max(order_day) FROM dated) AS is_complete
FROM compared LEFT JOIN clean_products USING (product_id)
GROUP BY order_month, category
