WITH histories AS (
    SELECT *, list_sort(list(amount) OVER (ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS history
    FROM revenue_series
),
baselines AS (
    SELECT *, CASE WHEN len(history) = 28 THEN (history[14] + history[15]) * 0.5 END AS middle FROM histories
),
distances AS (
    SELECT *, list_sort([abs(past - middle) FOR past IN history]) AS gaps FROM baselines
)
SELECT order_day, amount::DOUBLE AS revenue, middle::DOUBLE AS baseline, ((gaps[14] + gaps[15]) * 0.5)::DOUBLE AS spread,
    coalesce(abs(amount - middle) > 4.5 * (gaps[14] + gaps[15]) * 0.5, false) AS is_anomaly
FROM distances
