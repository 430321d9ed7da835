WITH stages AS (
    SELECT
        r.*,
        k.kind,
        CASE
            WHEN EXISTS (FROM raw_records x WHERE x.sync_id = r.sync_id AND x.kind = k.kind) THEN 'loaded'
            WHEN f.bad_lines > 0 THEN 'rejected'
            WHEN f.bad_lines = 0 THEN 'landed'
            WHEN NOT p.all_good THEN 'fetch_failed'
            WHEN p.all_good THEN 'fetched'
            WHEN cutoff IS NULL THEN 'bad_request'
            ELSE 'no_trace'
        END AS stage
    FROM requests r
    CROSS JOIN (VALUES ('issues'), ('prs')) k (kind)
    LEFT JOIN checked_files f ON f.sync_id = r.sync_id AND f.kind = k.kind
    LEFT JOIN (SELECT sync_id, kind, bool_and(items IS NOT NULL) AS all_good FROM final_replies GROUP BY ALL) p
        ON p.sync_id = r.sync_id AND p.kind = k.kind
)
SELECT
    i.sync_id,
    i.repo,
    i.stage AS issues_stage,
    p.stage AS prs_stage,
    i.stage = 'loaded' AND p.stage <> 'loaded' AND EXISTS (
        FROM stages e WHERE e.repo = i.repo AND e.asked_at < i.asked_at AND e.kind = 'prs' AND e.stage = 'loaded'
    ) AS half_loaded
FROM stages i JOIN stages p ON p.sync_id = i.sync_id AND i.kind = 'issues' AND p.kind = 'prs'
