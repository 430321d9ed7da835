WITH beliefs AS (
    SELECT true AS back_then, week_start, repo, created_at, closed_at
    FROM issue_rows JOIN mondays ON landed_at < week_start
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY recency DESC) = 1
    UNION ALL
    SELECT false, week_start, repo, created_at, closed_at FROM current_issues, mondays
)
SELECT
    week_start,
    repo,
    count(*) FILTER (back_then) AS open_known,
    count(*) FILTER (NOT back_then) AS open_now,
    open_now - open_known AS restated_by
FROM beliefs
WHERE created_at <= week_start AND (closed_at IS NULL OR closed_at::DATE > week_start)
GROUP BY week_start, repo
