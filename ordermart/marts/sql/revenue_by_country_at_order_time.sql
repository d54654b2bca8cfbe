WITH homes AS (
    SELECT customer_id, '-infinity'::TIMESTAMP AS since, country FROM clean_customers
    UNION ALL
    SELECT customer_id, make_timestamp(epoch_us(changed_at)), CASE WHEN change_type != 'delete' THEN country END
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT date_trunc('month', order_day)::DATE AS order_month, country,
    count(DISTINCT order_id) AS num_orders, sum(amount)::DOUBLE AS revenue
FROM sales_lines ASOF LEFT JOIN homes ON sales_lines.customer_id = homes.customer_id AND order_date >= since
WHERE order_day IS NOT NULL
GROUP BY ALL
