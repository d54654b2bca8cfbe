WITH buyers AS (
    SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS frequency, coalesce(sum(amount), 0) AS spent
    FROM sales_lines WHERE customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
