SELECT order_day, amount::DOUBLE AS revenue,
    (sum(amount) OVER (ORDER BY order_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(amount) OVER (ORDER BY order_day))::DOUBLE AS cumulative_revenue,
    amount / nullif(lag(amount, 7) OVER (ORDER BY order_day), 0) AS week_ratio
FROM revenue_series
