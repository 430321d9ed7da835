SELECT
    repo, number AS pr_number, title, state, created_at, merged_at, closed_at, author,
    additions, deletions, changed_files, NULL::BIGINT AS linked_issue
FROM pr_rows
