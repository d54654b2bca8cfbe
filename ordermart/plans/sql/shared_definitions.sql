-- The fields of every delivered file, by record; record 1 is the header.
drop_tokens AS (
    SELECT file_path, dataset, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(
            ltrim(content, chr(65279) || chr(13) || chr(10)), '("([^"]|"")*"?)?[^,\r\n]*(,|[\r\n]+|$)'
        ) AS tokens
        FROM drop_files
    )
),
drop_rows AS (
    SELECT file_path, dataset, record_number, list(
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE field END
        ORDER BY place
    ) AS fields
    FROM (
        SELECT *,
            regexp_extract(token, '^("([^"]|"")*"?)?[^,\r\n]*') AS field,
            1 + count(*) FILTER (NOT ends_with(token, ',')) OVER (
                PARTITION BY file_path ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS record_number
        FROM drop_tokens
    )
    GROUP BY ALL
    HAVING max(token) != ''
),
drop_headers AS (
    SELECT file_path, [lower(name) FOR name IN fields] AS header FROM drop_rows WHERE record_number = 1
),
drop_records AS (
    SELECT file_path, dataset, len(fields) = len(header) AS fits_header,
        nullif(fields[list_position(header, 'order_item_id')], '') AS order_item_id,
        nullif(fields[list_position(header, 'order_id')], '') AS order_id,
        nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
        nullif(fields[list_position(header, 'product_id')], '') AS product_id,
        nullif(fields[list_position(header, 'order_status')], '') AS order_status,
        nullif(fields[list_position(header, 'order_date')], '') AS order_date,
        nullif(fields[list_position(header, 'signup_date')], '') AS signup_date,
        nullif(fields[list_position(header, 'quantity')], '') AS quantity_text,
        nullif(fields[list_position(header, 'unit_price')], '') AS price_text,
        CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+') THEN try_cast(quantity_text AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(price_text AS DOUBLE) END AS unit_price
    FROM drop_rows JOIN drop_headers USING (file_path)
    WHERE record_number > 1
),

-- Every valid ISO text of the tables, with the day as written and the UTC instant that it names.
date_parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^ *(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]([01]?\d|2[0-3])(?::([0-5]?\d)(?::([0-5]?\d)(?:\.(\d+))?)?)?'
            || '(?:Z|([+-])(0\d|1[0-8])(?::?([0-5]\d))?)?)?)?)? *$',
        ['y', 'm', 'd', 'hh', 'mi', 'ss', 'fraction', 'offset_sign', 'offset_hh', 'offset_mi']
    ))
    FROM (
        SELECT order_date AS text FROM raw_orders
        UNION SELECT order_date FROM order_updates
        UNION SELECT signup_date FROM raw_customers
        UNION SELECT signup_date FROM customer_updates
        UNION SELECT unnest([order_date, signup_date]) FROM drop_records
    )
),
iso_texts AS (
    SELECT text,
        try_cast(y || '-' || coalesce(nullif(m, ''), '1') || '-' || coalesce(nullif(d, ''), '1') AS DATE) AS written_day,
        written_day
            + to_seconds(('0' || hh)::INTEGER * 3600 + ('0' || mi)::INTEGER * 60 + ('0' || ss)::INTEGER)
            + to_microseconds(rpad(fraction, 6, '0')::BIGINT)
            - to_minutes((offset_sign || '1')::INTEGER * (('0' || offset_hh)::INTEGER * 60 + ('0' || offset_mi)::INTEGER))
            AS instant
    FROM date_parts
    WHERE y != '' AND written_day IS NOT NULL
),

-- The dimensions.
first_customer_rows AS (
    SELECT * FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name, last_name, email, country, signup_date) = 1
),
clean_customers AS (
    SELECT customer_id, first_name, last_name, lower(trim(email, ' ')) AS email, country, written_day AS signup_date
    FROM first_customer_rows LEFT JOIN iso_texts ON signup_date = text
),
priced_products AS (
    SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price) FROM raw_products
),
clean_products AS (
    SELECT * FROM priced_products WHERE unit_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, unit_price) = 1
),
latest_product_changes AS (
    SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price)
    FROM product_updates WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
),
amended_products AS (
    SELECT * FROM clean_products ANTI JOIN latest_product_changes USING (product_id)
    UNION ALL
    SELECT product_id, product_name, category, unit_price
    FROM latest_product_changes WHERE change_type != 'delete' AND unit_price > 0
),

-- Orders, lines and sales, as delivered and as amended by the change log.
dated_orders AS (
    SELECT order_id, customer_id, instant AS order_date, instant::DATE AS order_day, order_status, extract_date
    FROM raw_orders LEFT JOIN iso_texts ON order_date = text
),
latest_orders AS (
    SELECT order_id, customer_id, instant AS order_date, order_status
    FROM raw_orders LEFT JOIN iso_texts ON order_date = text
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY extract_date DESC, customer_id, raw_orders.order_date, order_status
    ) = 1
),
valued_lines AS (
    SELECT *, quantity * unit_price AS line_total, quantity * try_cast(unit_price::VARCHAR AS DECIMAL(24, 8)) AS amount
    FROM raw_order_items
),
sales_lines AS (
    SELECT order_item_id, order_id, customer_id, product_id, order_date, quantity, unit_price, line_total,
        order_day, amount, greatest(dated_orders.extract_date, valued_lines.extract_date) AS arrival
    FROM valued_lines JOIN dated_orders USING (order_id)
    WHERE order_status = 'completed'
),
latest_order_changes AS (
    SELECT order_id, customer_id, instant AS order_date, order_status, change_id, change_type
    FROM order_updates LEFT JOIN iso_texts ON order_date = text
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
amended_sales_lines AS (
    SELECT order_id, order_day, amount, product_id FROM sales_lines ANTI JOIN latest_order_changes USING (order_id)
    UNION ALL
    SELECT order_id, order_date::DATE, amount, product_id
    FROM valued_lines JOIN latest_order_changes USING (order_id)
    WHERE change_type != 'delete' AND order_status = 'completed'
),
daily_sales AS (
    SELECT order_day, count(DISTINCT order_id) AS num_orders, sum(amount)::DOUBLE AS total_revenue,
        sign(sum(amount)) * (floor(abs(sum(amount)) * 200 + count(amount))::HUGEINT // (2 * count(amount))) / 100
            AS avg_line_value
    FROM sales_lines GROUP BY order_day
),
revenue_series AS (
    SELECT order_day, coalesce(sum(amount), 0) AS amount
    FROM (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM sales_lines)
    LEFT JOIN sales_lines USING (order_day)
    GROUP BY order_day
),

-- Joint purchases.
basket_items AS (
    SELECT DISTINCT order_id, product_id FROM sales_lines WHERE product_id IS NOT NULL
),
product_pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
