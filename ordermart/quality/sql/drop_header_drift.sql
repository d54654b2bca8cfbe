WITH declarations (dataset, declared) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'country', 'signup_date']),
        ('products', ['product_id', 'product_name', 'category', 'unit_price']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'order_status']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
),
compared AS (
    SELECT file_path, dataset,
        [name FOR name IN declared IF NOT list_contains(coalesce(header, []), name)] AS missing,
        list_distinct([name FOR name IN coalesce(header, []) IF NOT list_contains(declared, name)]) AS extra,
        [list_position(header, name) FOR name IN declared IF list_contains(header, name)] AS places
    FROM drop_files JOIN declarations USING (dataset) LEFT JOIN drop_headers USING (file_path)
)
SELECT file_path, dataset,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    places != list_sort(places) AS reordered
FROM compared WHERE len(missing) > 0 OR len(extra) > 0 OR reordered
