WITH RECURSIVE links AS (
    SELECT DISTINCT a.id AS blocker, b.id AS blocked
    FROM current_issues a
    JOIN (SELECT *, unnest(blocked_by) AS named FROM current_issues) b
        ON b.repo = a.repo AND b.named = a.number AND b.id <> a.id
),
reached (blocker, blocked, steps) USING KEY (blocker, blocked) AS (
    SELECT blocker, blocked, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.blocker, l.blocked, r.steps + 1
    FROM reached r
    JOIN links l ON l.blocker = r.blocked AND l.blocked <> r.blocker
    ANTI JOIN recurring.reached known ON known.blocker = r.blocker AND known.blocked = l.blocked
)
SELECT
    a.id AS issue_id,
    a.repo,
    count(*) FILTER (steps = 1) AS blocks_directly,
    count(*) AS blocks_total,
    count(*) FILTER (b.state = 'open') AS blocks_open,
    max(steps) AS depth
FROM reached JOIN current_issues a ON a.id = blocker JOIN current_issues b ON b.id = blocked
WHERE a.state = 'open'
GROUP BY a.id, a.repo
