SELECT
    i.id AS issue_id,
    i.repo,
    count(p.id) AS merges_7d,
    last(p.id ORDER BY p.merged_at, p.id) AS pr_id,
    min(date_sub('hour', p.merged_at, i.created_at)) AS hours_since_merge
FROM current_issues i
LEFT JOIN current_prs p ON p.repo = i.repo AND p.merged_at BETWEEN i.created_at - INTERVAL 168 HOUR AND i.created_at
WHERE i.is_bug AND i.created_at IS NOT NULL
GROUP BY i.id, i.repo
