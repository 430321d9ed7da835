SELECT
    id AS issue_id,
    CASE
        WHEN bool_and(stage = 'landed') OVER issue THEN 'inserted'
        WHEN bool_and(stage = 'loaded') OVER issue THEN 'untouched'
        WHEN stage = 'landed' THEN 'updated'
        ELSE 'stale'
    END AS action,
    repo, state, updated_at, closed_at, assignee, sync_id
FROM records
WHERE kind = 'issues' AND stage IN ('loaded', 'landed') AND id IS NOT NULL
WINDOW issue AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY recency DESC, stage = 'loaded' DESC) = 1
