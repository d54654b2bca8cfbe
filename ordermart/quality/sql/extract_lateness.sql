SELECT extract_date, count(*) AS row_count, count(*) - count(order_day) AS undated_rows,
    count(*) FILTER (extract_date - order_day > 1) AS late_rows,
    count(DISTINCT order_day) FILTER (extract_date - order_day > 1) AS reopened_days,
    max(extract_date - order_day)::INTEGER AS max_lag_days,
    max(order_day) AS newest_day
FROM dated_orders GROUP BY extract_date
