SELECT
    id AS pr_id, repo, number AS pr_number, state, author, created_at, updated_at, merged_at, closed_at,
    additions, deletions,
    (SELECT min(landed_at) FROM pr_rows r WHERE r.id = c.id) AS first_landed_at,
    (SELECT max(landed_at) FROM pr_rows r WHERE r.id = c.id) AS last_landed_at
FROM current_prs c
