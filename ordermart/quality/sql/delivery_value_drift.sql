WITH cells AS (
    SELECT 'raw_orders' AS table_name, extract_date, unnest(['order_status', 'is_guest']) AS feature, unnest([
        CASE WHEN order_status IN ('completed', 'cancelled', 'returned') THEN order_status END,
        (customer_id IS NULL)::VARCHAR
    ]) AS band
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', extract_date, feature,
        CASE WHEN number > 0 THEN floor(log2(least(number, 1e18)))::VARCHAR WHEN number <= 0 THEN 'none' END
    FROM (
        SELECT extract_date, unnest(['quantity', 'unit_price']) AS feature, unnest([quantity, unit_price]) AS number
        FROM raw_order_items
    )
),
bands AS (
    SELECT delivery.table_name, delivery.extract_date, feature, band,
        count(*) FILTER (cells.extract_date = delivery.extract_date) AS rows_now,
        count(*) FILTER (cells.extract_date < delivery.extract_date) AS rows_before
    FROM (SELECT DISTINCT table_name, extract_date FROM cells) AS delivery
    JOIN cells ON cells.table_name = delivery.table_name
        AND cells.extract_date BETWEEN delivery.extract_date - 28 AND delivery.extract_date
    GROUP BY ALL
),
shares AS (
    SELECT *,
        (rows_now + 0.5) / sum(rows_now + 0.5) OVER one_feature AS share_now,
        (rows_before + 0.5) / sum(rows_before + 0.5) OVER one_feature AS share_before
    FROM bands
    WINDOW one_feature AS (PARTITION BY extract_date, feature)
)
SELECT table_name, extract_date, feature, sum(rows_now)::BIGINT AS row_count, sum(rows_before)::BIGINT AS history_rows,
    CASE WHEN history_rows > 0 THEN sum((share_now - share_before) * ln(share_now / share_before)) END AS stability_index,
    least(row_count, history_rows) >= 100 AND stability_index > 0.25 AS drifted
FROM shares
GROUP BY table_name, extract_date, feature
