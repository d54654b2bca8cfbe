WITH monthly AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month, category, product_id, sum(amount) AS amount
    FROM sales_lines JOIN clean_products USING (product_id)
    WHERE order_day IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
    (row_number() OVER (PARTITION BY order_month, category ORDER BY amount DESC NULLS LAST, product_id))::INTEGER AS position,
    product_id, amount::DOUBLE AS revenue,
    amount / nullif(sum(amount) OVER (PARTITION BY order_month, category), 0) AS revenue_share
FROM monthly
QUALIFY position <= 10
