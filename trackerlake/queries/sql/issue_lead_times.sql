SELECT
    i.id AS issue_id,
    i.repo,
    count(*) OVER (PARTITION BY i.id) AS fixing_prs,
    p.id AS pr_id,
    date_sub('hour', i.created_at, p.merged_at) AS lead_hours,
    date_sub('hour', i.created_at, p.created_at) AS wait_hours,
    date_sub('hour', p.created_at, p.merged_at) AS review_hours
FROM current_issues i JOIN current_prs p ON p.repo = i.repo AND i.number IN p.closes AND p.merged_at >= i.created_at
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY p.merged_at, p.id) = 1
