WITH singles AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b, pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_items) / (orders_a * orders_b) AS lift
FROM product_pairs JOIN singles a ON product_a = a.product_id JOIN singles b ON product_b = b.product_id
WHERE pair_orders >= 3
