SELECT names[1] AS old_repo, names[-1] AS new_repo, count(*) AS issues_moved, max(landed_at) AS last_seen_at
FROM (
    SELECT list(repo ORDER BY landed_at, sync_id, line_no) AS names, max(landed_at) AS landed_at
    FROM issue_rows
    WHERE id IS NOT NULL AND repo IS NOT NULL
    GROUP BY id
)
WHERE old_repo <> new_repo
GROUP BY ALL
