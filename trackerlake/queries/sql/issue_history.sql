WITH snapshots AS (
    SELECT id, updated_at, {state: state, assignee: assignee, labels: list_sort(list_distinct(labels))} AS tracked
    FROM issue_rows
    WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY recency DESC) = 1
),
starts AS (
    SELECT * FROM snapshots QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT
    id AS issue_id,
    (row_number() OVER issue)::INT AS version_no,
    tracked.*,
    updated_at AS valid_from,
    lead(updated_at) OVER issue AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW issue AS (PARTITION BY id ORDER BY updated_at)
