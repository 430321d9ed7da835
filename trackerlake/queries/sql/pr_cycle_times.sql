SELECT repo, number AS pr_number, created_at, merged_at, cycle_days
FROM pr_rows
WHERE merged_at IS NOT NULL
