SELECT
    sync_id,
    repo,
    landing_key,
    lead(sync_id) OVER same_key AS overwritten_by,
    lead(asked_at) OVER same_key AS overwritten_at,
    lead(repo) OVER same_key <> repo AS by_other_repo
FROM (SELECT *, replace(repo, '/', '_') || '/issues/' || tag || '.jsonl' AS landing_key FROM requests)
WHERE cutoff IS NOT NULL
WINDOW same_key AS (PARTITION BY landing_key ORDER BY asked_at, sync_id)
QUALIFY overwritten_by IS NOT NULL
