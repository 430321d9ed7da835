WITH activity AS (
    SELECT author, date_trunc('month', created_at)::DATE AS month
    FROM current_records
    WHERE author IS NOT NULL AND created_at < '2025-07-01'
),
members AS (
    SELECT author, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM activity
    GROUP BY author
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_after,
    cohort_size,
    count(DISTINCT author) AS active_authors,
    active_authors / cohort_size AS retention
FROM members JOIN activity USING (author)
GROUP BY cohort_month, months_after, cohort_size
