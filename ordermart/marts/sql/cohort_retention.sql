WITH weekly AS (
    SELECT customer_id, amount, date_trunc('week', order_day)::DATE AS week_start,
        min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM sales_lines WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weekly GROUP BY ALL)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention, sum(amount)::DOUBLE AS revenue
FROM weekly JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
