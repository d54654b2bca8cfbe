WITH versions AS (
    SELECT false AS backfilled, order_day, amount FROM sales_lines
    UNION ALL SELECT true, order_day, amount FROM amended_sales_lines
)
SELECT order_day, count(*) AS line_count, sum(amount)::DOUBLE AS revenue, backfilled
FROM versions
WHERE backfilled = coalesce(order_day BETWEEN DATE '2026-02-01' AND DATE '2026-02-28', false)
GROUP BY ALL
