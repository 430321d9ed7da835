SELECT
    repo,
    count(*) AS open_issues,
    count(*) FILTER (age < 7) AS under_7d,
    count(*) FILTER (age >= 7 AND age < 30) AS from_7d,
    count(*) FILTER (age >= 30 AND age < 60) AS from_30d,
    count(*) FILTER (age >= 60) AS from_60d,
    count(*) FILTER (coalesce(updated_at, created_at) < '2025-05-31') AS stale_issues,
    first(id ORDER BY created_at, id) AS oldest_issue_id,
    first(age ORDER BY created_at, id) AS oldest_age_days
FROM (SELECT *, date_sub('day', created_at, TIMESTAMP '2025-06-30') AS age FROM current_issues)
WHERE created_at <= '2025-06-30' AND (closed_at IS NULL OR closed_at::DATE > '2025-06-30')
GROUP BY repo
