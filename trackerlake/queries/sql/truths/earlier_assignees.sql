-- The people whom suggest_assignees may suggest, the most frequent first.
SELECT repo, assignee
FROM current_issues
WHERE assignee IS NOT NULL AND created_at < '2025-05-01'
GROUP BY repo, assignee
ORDER BY count(*) DESC, assignee
