SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date, count(*) AS line_count,
    count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS order_total
FROM sales_lines GROUP BY order_id
