WITH latest AS (
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM clean_customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT customer_id, first_name, last_name, lower(trim(email, ' ')), country, written_day
FROM latest LEFT JOIN iso_texts ON signup_date = text
WHERE change_type != 'delete'
