WITH fates AS (
    SELECT
        *,
        CASE
            WHEN row_number() OVER (PARTITION BY landing_key ORDER BY landed_at DESC, sync_id DESC) > 1
                THEN 'overwritten'
            WHEN bad_lines > 0 THEN 'rejected'
            ELSE 'recovered'
        END AS status
    FROM (SELECT *, replace(repo, '/', '_') || '/' || kind || '/' || tag || '.jsonl' AS landing_key FROM checked_files)
),
versions AS (
    SELECT DISTINCT sync_id, kind, status, id, updated_at
    FROM records JOIN fates USING (sync_id, kind)
    WHERE stage IN ('landed', 'rejected') AND id IS NOT NULL
),
lost AS (
    SELECT * FROM versions v
    ANTI JOIN (SELECT * FROM versions WHERE status = 'recovered') r
        ON r.kind = v.kind AND r.id = v.id AND r.updated_at IS NOT DISTINCT FROM v.updated_at
)
SELECT
    sync_id, kind, repo, landing_key, status,
    CASE status WHEN 'recovered' THEN line_count ELSE 0 END AS rows_recovered,
    line_count - rows_recovered AS lines_lost,
    (SELECT count(*) FROM lost l WHERE l.sync_id = f.sync_id AND l.kind = f.kind) AS versions_lost
FROM fates f
