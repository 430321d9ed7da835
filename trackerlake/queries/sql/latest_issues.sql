SELECT
    id AS issue_id, repo, number AS issue_number, title, state, created_at, updated_at, closed_at,
    labels, assignee, sync_id,
    (SELECT count(*) FROM issue_rows r WHERE r.id = c.id) AS raw_rows
FROM current_issues c
