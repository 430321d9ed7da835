SELECT
    q.repo,
    count(DISTINCT i.sync_id) AS loaded_syncs,
    max(landed_at) AS last_landed_at,
    max(updated_at) FILTER (updated_at <= landed_at) AS high_water,
    coalesce(high_water::DATE, '2025-06-23') AS next_since,
    next_since < '2025-06-23' AS is_behind
FROM requests q LEFT JOIN issue_rows i ON i.sync_id = q.sync_id
GROUP BY q.repo
