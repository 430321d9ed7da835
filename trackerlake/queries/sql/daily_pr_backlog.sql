SELECT
    date,
    repo,
    count(*) FILTER (created_at::DATE = date) AS opened_today,
    count(*) FILTER (merged_at::DATE = date) AS merged_today,
    count(*) FILTER (closed_at::DATE = date AND merged_at IS NULL) AS abandoned_today,
    count(*) FILTER (created_at <= date AND coalesce(merged_at, closed_at, 'infinity')::DATE > date) AS open_prs
FROM current_prs, days
GROUP BY date, repo
