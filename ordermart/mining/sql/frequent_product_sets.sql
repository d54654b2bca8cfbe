WITH RECURSIVE occurrences (order_id, items, basket_count) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM basket_items
    UNION ALL
    SELECT order_id, list_append(items, product_id), count(*) OVER (PARTITION BY items, product_id) AS grown_count
    FROM occurrences JOIN basket_items USING (order_id)
    WHERE basket_count >= 5 AND product_id > items[-1]
    QUALIFY grown_count >= 5
)
SELECT DISTINCT array_to_string(items, ',') AS products, len(items)::INTEGER AS set_size, basket_count
FROM occurrences WHERE len(items) > 1
