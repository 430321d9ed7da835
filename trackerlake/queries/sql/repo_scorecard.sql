SELECT
    repo,
    count(*) FILTER (is_open AND kind = 'issues') AS open_issues,
    count(*) FILTER (is_open AND kind = 'prs') AS open_prs,
    count(*) FILTER (is_new_issue) AS opened_30d,
    count(*) FILTER (kind = 'issues' AND closed_at >= '2025-05-31') AS closed_30d,
    count(*) FILTER (merged_at >= '2025-05-31') AS merged_30d,
    count(*) FILTER (is_new_issue AND is_bug) / nullif(opened_30d, 0) AS bug_share,
    count(*) FILTER (is_new_issue AND is_feature) / nullif(opened_30d, 0) AS feature_share,
    avg(date_sub('hour', created_at, merged_at)) FILTER (merged_at >= '2025-05-31') / 24 AS mean_cycle_days
FROM (
    SELECT
        *,
        created_at <= '2025-06-30' AND (closed_at IS NULL OR closed_at::DATE > '2025-06-30') AS is_open,
        kind = 'issues' AND created_at >= '2025-05-31' AS is_new_issue
    FROM current_records
)
GROUP BY repo
