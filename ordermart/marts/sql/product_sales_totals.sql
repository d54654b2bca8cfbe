SELECT product_id, sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_id) AS num_orders,
    sum(amount)::DOUBLE AS revenue, clean_products.product_id IS NOT NULL AS in_catalog, product_name, category
FROM sales_lines LEFT JOIN clean_products USING (product_id)
GROUP BY ALL
