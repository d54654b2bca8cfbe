WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
),
split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
lengths AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
),
placed AS (
    SELECT id, is_item, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
),
runs AS (
    SELECT id, is_item, place, size, string_agg(word, ' ') OVER (
        PARTITION BY id, is_item, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS run
    FROM placed JOIN lengths ON NOT is_item OR size = least(n_words, 10)
    QUALIFY place + size <= n_words
),
hits AS (
    SELECT found.id AS doc_id, sought.id::VARCHAR AS item_id, unnest(range(found.place, found.place + found.size)) AS place
    FROM runs AS found JOIN runs AS sought USING (run)
    WHERE sought.is_item AND NOT found.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits ON id = doc_id
GROUP BY id, n_words
