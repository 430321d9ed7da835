SELECT
    repo, kind, tag, sync_id,
    replace(repo, '/', '_') || '/' || kind || '/' || tag || '.jsonl' AS landing_key,
    (SELECT count(*) FROM synced_records r WHERE r.sync_id = s.sync_id AND r.kind = k.kind) AS line_count
FROM syncs s, (VALUES ('issues'), ('prs')) k(kind)
WHERE is_ok
QUALIFY row_number() OVER (PARTITION BY repo, kind, tag ORDER BY asked_at DESC, sync_id DESC) = 1
