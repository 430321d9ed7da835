SELECT
    sync_id, page_no, line_no AS element_no, synced_repo AS repo, repo AS base_repo,
    id AS pr_id, number AS pr_number, state, updated_at, merged_at
FROM records
WHERE stage = 'fetched' AND kind = 'prs'
