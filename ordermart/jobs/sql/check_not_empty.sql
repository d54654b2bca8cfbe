SELECT 'daily_revenue_mart' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM daily_sales
