SELECT arrival AS load_date, order_day, count(*) AS added_lines,
    (sum(count(*)) OVER (PARTITION BY order_day ORDER BY arrival))::BIGINT AS total_lines
FROM sales_lines
GROUP BY arrival, order_day
QUALIFY arrival > greatest((SELECT max(extract_date) FROM raw_orders), (SELECT max(extract_date) FROM raw_order_items)) - 3
