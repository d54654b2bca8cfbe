WITH states (customer_id, since, state) AS (
    SELECT customer_id, NULL::TIMESTAMP, [email, country] FROM clean_customers
    UNION ALL
    SELECT customer_id, make_timestamp(epoch_us(changed_at)),
        CASE WHEN change_type != 'delete' THEN [lower(trim(email, ' ')), country] END
    FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST)
),
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY since NULLS FIRST))::INTEGER AS version,
    state[1] AS email, state[2] AS country, since AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE state IS NOT NULL
