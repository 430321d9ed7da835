WITH snapshots AS (
    SELECT * FROM issue_rows
    WHERE id IS NOT NULL AND updated_at IS NOT NULL AND state IN ('open', 'closed')
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY recency DESC) = 1
)
SELECT
    id AS issue_id,
    last(repo ORDER BY updated_at) AS repo,
    last(state ORDER BY updated_at) AS state,
    count(*) FILTER (reopens) AS reopenings,
    min(updated_at) FILTER (reopens) AS first_seen_at,
    max(updated_at) FILTER (reopens) AS last_seen_at
FROM (
    SELECT *, state = 'open' AND lag(state) OVER (PARTITION BY id ORDER BY updated_at) = 'closed' AS reopens
    FROM snapshots
)
GROUP BY id
HAVING reopenings > 0
