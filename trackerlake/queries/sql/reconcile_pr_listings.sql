WITH sides AS (
    SELECT kind, sync_id, number, max(updated_at) AS updated_at
    FROM records
    WHERE stage = 'fetched' AND number IS NOT NULL AND (kind = 'prs' OR is_pull_request)
    GROUP BY ALL
)
SELECT
    l.sync_id,
    l.number AS pr_number,
    CASE WHEN f.number IS NULL THEN 'missing' ELSE 'stale' END AS problem,
    l.updated_at AS listed_updated_at,
    f.updated_at AS fetched_updated_at
FROM sides l LEFT JOIN sides f ON f.kind = 'prs' AND f.sync_id = l.sync_id AND f.number = l.number
WHERE l.kind = 'issues' AND (f.number IS NULL OR f.updated_at < l.updated_at)
