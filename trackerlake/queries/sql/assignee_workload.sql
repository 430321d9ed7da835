SELECT
    assignee,
    count(*) FILTER (is_open) AS open_issues,
    count(*) FILTER (is_open AND is_bug) AS open_bugs,
    count(DISTINCT repo) FILTER (is_open) AS open_repos,
    count(*) FILTER (closed_at >= '2025-05-31') AS closed_30d,
    rank() OVER (ORDER BY open_issues DESC) AS load_rank
FROM (
    SELECT *, created_at <= '2025-06-30' AND (closed_at IS NULL OR closed_at::DATE > '2025-06-30') AS is_open
    FROM current_issues
)
WHERE assignee IS NOT NULL
GROUP BY assignee
