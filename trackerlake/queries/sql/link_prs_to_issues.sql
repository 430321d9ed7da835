SELECT
    p.id AS pr_id, p.repo, p.number AS pr_number,
    coalesce(len(list_distinct(p.closes)), 0)::INT AS closing_refs,
    i.number AS linked_issue, i.id AS issue_id
FROM current_prs p LEFT JOIN current_issues i ON i.repo = p.repo AND i.number IN p.closes
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY list_position(p.closes, i.number), i.id) = 1
