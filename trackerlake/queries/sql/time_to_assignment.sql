WITH versions AS (
    SELECT id, repo, created_at, updated_at, assignee FROM issue_rows
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY sync_id DESC, line_no DESC) = 1
),
assigned AS (
    SELECT *
    FROM (SELECT *, lag(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS previous_at FROM versions)
    WHERE assignee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at) = 1
)
SELECT
    id AS issue_id,
    l.repo,
    l.created_at,
    a.assignee AS first_assignee,
    a.updated_at AS assigned_seen_at,
    coalesce(date_sub('hour', l.created_at, if(a.assignee IS NULL, l.updated_at, a.previous_at)), 0) AS min_wait_hours,
    date_sub('hour', l.created_at, a.updated_at) AS max_wait_hours
FROM (SELECT * FROM versions QUALIFY updated_at = max(updated_at) OVER (PARTITION BY id)) l
LEFT JOIN assigned a USING (id)
WHERE l.created_at IS NOT NULL
