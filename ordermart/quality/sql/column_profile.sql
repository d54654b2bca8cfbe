WITH cells AS (
    SELECT 'raw_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT table_name, column_name FROM information_schema.columns WHERE starts_with(table_name, 'raw_')
),
counted AS (SELECT table_name, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(length(cell)) FILTER (column_name NOT IN ('quantity', 'unit_price', 'extract_date')))::INTEGER AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name) GROUP BY table_name, column_name
