WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email
    FROM (SELECT customer_id, email FROM raw_customers UNION ALL SELECT customer_id, email FROM customer_updates)
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT unnest([customer_id, anchor]) AS source, unnest([anchor, customer_id]) AS target
    FROM (SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS anchor FROM addresses WHERE contains(email, '@'))
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM addresses
    UNION
    SELECT target, origin FROM reached JOIN links ON customer_id = source WHERE origin < target
),
clusters AS (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
