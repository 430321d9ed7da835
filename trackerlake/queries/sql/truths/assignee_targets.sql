-- suggest_assignees without its suggestion.
SELECT id AS issue_id, repo, assignee
FROM current_issues
WHERE created_at >= '2025-05-01'
    AND repo IN (SELECT repo FROM current_issues WHERE assignee IS NOT NULL AND created_at < '2025-05-01')
