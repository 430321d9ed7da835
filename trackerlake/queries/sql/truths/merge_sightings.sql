-- The rows of which stream_merge_feed keeps one per pull request and time of merging.
SELECT id AS pr_id, merged_at, repo, number AS pr_number, cycle_days
FROM pr_rows
WHERE id IS NOT NULL AND merged_at IS NOT NULL
