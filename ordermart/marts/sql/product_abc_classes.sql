WITH ranked AS (
    SELECT product_id, amount, row_number() OVER best_first AS position, sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS total
    FROM (SELECT product_id, sum(amount) AS amount FROM sales_lines WHERE product_id IS NOT NULL GROUP BY ALL)
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, position, so_far / total AS cumulative_share,
    CASE WHEN so_far - amount < 0.8 * total THEN 'A' WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
