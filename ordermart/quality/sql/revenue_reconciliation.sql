WITH multipliers AS (
    SELECT order_id, count(*) FILTER (order_status = 'completed') AS multiplier FROM raw_orders GROUP BY ALL
)
SELECT
    CASE WHEN multiplier IS NULL THEN 'no_order' WHEN multiplier = 0 THEN 'not_completed'
        WHEN multiplier = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS bucket,
    clean_products.product_id IS NOT NULL AS in_catalog,
    count(*) AS raw_lines,
    coalesce(sum(amount), 0)::DOUBLE AS raw_amount,
    coalesce(sum(multiplier), 0)::BIGINT AS fact_lines,
    coalesce(sum(amount * multiplier), 0)::DOUBLE AS fact_amount
FROM valued_lines LEFT JOIN multipliers USING (order_id) LEFT JOIN clean_products USING (product_id)
GROUP BY ALL
