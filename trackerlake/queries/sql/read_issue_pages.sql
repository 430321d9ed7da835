SELECT
    sync_id, page_no, line_no AS element_no, synced_repo AS repo, id AS record_id, number, state, updated_at,
    is_pull_request, coalesce(updated_at >= cutoff, false) AS in_window
FROM records LEFT JOIN requests USING (sync_id)
WHERE stage = 'fetched' AND kind = 'issues'
