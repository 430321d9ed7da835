SELECT DISTINCT
    i.id AS issue_id, p.id AS pr_id, i.created_at, p.merged_at,
    date_sub('hour', i.created_at, p.merged_at) AS lead_hours
FROM issue_rows i
JOIN (SELECT *, unnest(closes) AS closed_number FROM pr_rows) p ON p.repo = i.repo AND p.closed_number = i.number
WHERE i.id IS NOT NULL AND p.id IS NOT NULL AND p.merged_at BETWEEN i.created_at AND i.created_at + INTERVAL 60 DAY
