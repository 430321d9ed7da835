SELECT
    sync_id, kind, repo, tag, line_count, bad_lines, first_bad_line,
    CASE WHEN bad_lines = 0 THEN line_count ELSE 0 END AS rows_loaded
FROM checked_files
