SELECT
    s.sync_id, s.repo, s.tag,
    CASE WHEN is_ok THEN 'ok' ELSE 'failed' END AS status,
    count(*) FILTER (kind = 'issues') AS issues,
    count(*) FILTER (kind = 'prs') AS prs
FROM syncs s LEFT JOIN synced_records USING (sync_id)
GROUP BY ALL
