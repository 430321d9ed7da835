SELECT
    date,
    repo,
    count(*) FILTER (created_at::DATE = date) AS opened_today,
    count(*) FILTER (closed_at::DATE = date) AS closed_today,
    count(*) FILTER (created_at <= date AND (closed_at IS NULL OR closed_at::DATE > date)) AS open_issues
FROM issue_rows, days
GROUP BY date, repo
