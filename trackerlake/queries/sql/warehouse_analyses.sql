SELECT table_name, repo, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS check_total
FROM (
    SELECT 'current_issues' AS table_name, repo, is_bug::BIGINT AS amount FROM current_issues
    UNION ALL SELECT 'current_pull_requests', repo, (merged_at IS NOT NULL)::BIGINT FROM current_prs
    UNION ALL SELECT 'backlog_aging', repo, stale_issues FROM (backlog_aging.sql)
    UNION ALL SELECT 'label_backlog_weekly', repo, unassigned FROM (label_backlog_weekly.sql)
    UNION ALL SELECT 'bug_spikes', repo, bugs_opened FROM (bug_spikes.sql)
    UNION ALL SELECT 'repo_scorecard', repo, open_prs FROM (repo_scorecard.sql)
    UNION ALL SELECT 'velocity_trend', repo, issues_closed FROM (velocity_trend.sql)
    UNION ALL SELECT 'pr_cycle_percentiles', repo, merged_prs FROM (pr_cycle_percentiles.sql)
    UNION ALL SELECT 'issue_lead_times', repo, lead_hours FROM (issue_lead_times.sql)
    UNION ALL SELECT 'contributor_concentration', repo, authors_for_80 FROM (contributor_concentration.sql)
)
GROUP BY table_name, repo
