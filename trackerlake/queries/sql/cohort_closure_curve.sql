SELECT
    week_start,
    weeks_after,
    count(*) AS cohort_size,
    count(*) FILTER (closed_at < week_start + 7 * (weeks_after + 1)) AS closed_by_then,
    closed_by_then / cohort_size AS closed_share
FROM (SELECT date_trunc('week', created_at)::DATE AS week_start, closed_at FROM current_issues)
JOIN (SELECT range::INT AS weeks_after FROM range(26)) ON week_start + 7 * weeks_after <= '2025-06-23'
WHERE week_start >= '2024-12-30'
GROUP BY week_start, weeks_after
