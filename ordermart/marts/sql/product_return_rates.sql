WITH shipped AS (
    SELECT order_id, bool_or(order_status = 'returned') AS returned
    FROM raw_orders WHERE order_status IN ('completed', 'returned') GROUP BY ALL
)
SELECT product_id, sum(quantity)::BIGINT AS shipped_units,
    coalesce(sum(quantity) FILTER (returned), 0)::BIGINT AS returned_units,
    returned_units / shipped_units AS return_rate,
    coalesce(sum(amount) FILTER (returned), 0)::DOUBLE AS returned_value
FROM valued_lines JOIN shipped USING (order_id)
WHERE product_id IS NOT NULL AND quantity > 0
GROUP BY product_id
