SELECT
    sync_id,
    kind,
    CASE WHEN bad_lines > 0 THEN NULL WHEN kind = 'issues' OR landed_at < '2025-07-05' THEN 1 ELSE 2 END
        AS loaded_in_run,
    CASE WHEN bad_lines = 0 THEN line_count ELSE 0 END AS raw_rows
FROM checked_files
