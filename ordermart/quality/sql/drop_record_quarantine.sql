WITH verdicts AS (
    SELECT file_path, CASE
        WHEN NOT fits_header THEN 'wrong_width'
        WHEN quantity_text IS NOT NULL AND quantity IS NULL
            OR price_text IS NOT NULL AND unit_price IS NULL
            OR order_date IS NOT NULL AND order_date NOT IN (SELECT text FROM iso_texts)
            OR signup_date IS NOT NULL AND signup_date NOT IN (SELECT text FROM iso_texts) THEN 'bad_value'
        ELSE 'accepted'
    END AS verdict
    FROM drop_records
)
SELECT file_path, dataset, count(verdict) AS record_count,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
    count(*) FILTER (verdict = 'bad_value') AS bad_value
FROM drop_files LEFT JOIN verdicts USING (file_path) GROUP BY ALL
