SELECT table_name, row_count, coalesce(check_total, 0)::BIGINT AS check_total
FROM (
    SELECT 'issues' AS table_name, count(*) AS row_count, count(*) FILTER (is_bug) AS check_total FROM issue_rows
    UNION ALL SELECT 'curated_issues', count(*), count(zoned_created_at) FROM issue_rows
    UNION ALL SELECT 'pull_requests', count(*), count(merged_at) FROM pr_rows
    UNION ALL SELECT 'weekly_velocity', count(*), sum(issues_closed + prs_merged) FROM velocity
    UNION ALL SELECT 'weekly_issue_cohorts', count(*), sum(closed_in_same_week) FROM cohorts
    UNION ALL SELECT 'pr_cycle_times', count(merged_at), count(*) FILTER (cycle_days >= 1) FROM pr_rows
    UNION ALL SELECT 'bug_hotspots', count(*), sum(opened_30d) FROM hotspots
    UNION ALL
    SELECT
        'daily_issue_backlog',
        count(DISTINCT (repo, date)),
        count(*) FILTER (created_at <= date AND (closed_at IS NULL OR closed_at::DATE > date))
    FROM issue_rows, days
)
