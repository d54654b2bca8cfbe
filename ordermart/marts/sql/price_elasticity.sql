WITH centred AS (
    SELECT product_id,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        min(unit_price) OVER product < max(unit_price) OVER product AS repriced
    FROM sales_lines
    WHERE quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN clean_products USING (product_id)
GROUP BY category
