WITH snapshots AS (
    SELECT * FROM issue_rows
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY recency DESC) = 1
),
pairs AS (
    SELECT *, lag(labels) OVER issue AS old_labels, lag(updated_at) OVER issue AS previous_at
    FROM snapshots
    WINDOW issue AS (PARTITION BY id ORDER BY updated_at)
)
SELECT
    id AS issue_id, updated_at AS seen_at, label,
    CASE WHEN label IN labels THEN 'added' ELSE 'removed' END AS action,
    previous_at, repo
FROM (SELECT *, unnest(list_distinct(labels || old_labels)) AS label FROM pairs WHERE previous_at IS NOT NULL)
WHERE (label IN labels) <> (label IN old_labels)
