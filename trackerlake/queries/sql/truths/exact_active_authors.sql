-- The counts that approx_active_authors estimates.
SELECT
    date,
    count(DISTINCT author) FILTER (date - created_at::DATE < 7) AS authors_7d,
    count(DISTINCT author) AS authors_30d
FROM days LEFT JOIN raw_records ON date - created_at::DATE BETWEEN 0 AND 29
GROUP BY date
