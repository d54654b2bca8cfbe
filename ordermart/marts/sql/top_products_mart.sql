SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(amount)::DOUBLE AS revenue, product_name, category,
    clean_products.unit_price
FROM sales_lines JOIN clean_products USING (product_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 10
