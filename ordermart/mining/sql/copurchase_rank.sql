WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target, pair_orders AS weight
    FROM product_pairs WHERE pair_orders >= 3
),
nodes AS (
    SELECT source, count(*) AS neighbours, sum(weight) AS strength, count(*) OVER () AS node_count FROM links GROUP BY source
),
scores (iteration, source, score) AS (
    SELECT 0, source, 1 / node_count FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / node_count + 0.85 * sum(score * weight / strength)
    FROM scores JOIN links USING (source) JOIN nodes USING (source)
    WHERE iteration < 10
    GROUP BY iteration, target, node_count
)
SELECT source AS product_id, neighbours, score FROM scores JOIN nodes USING (source) WHERE iteration = 10
