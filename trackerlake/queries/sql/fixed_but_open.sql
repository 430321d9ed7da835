SELECT i.id AS issue_id, i.repo, i.number AS issue_number, p.id AS pr_id, p.merged_at
FROM current_issues i JOIN current_prs p ON p.repo = i.repo AND i.number IN p.closes
WHERE i.state = 'open' AND p.merged_at >= coalesce(i.created_at, '-infinity')
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY p.merged_at DESC, p.id DESC) = 1
