-- predict_bug_label without its prediction.
SELECT id AS issue_id, CASE WHEN labels <> [] THEN is_bug END AS is_bug
FROM current_issues
WHERE (labels <> [] AND created_at < '2025-05-01') IS NOT TRUE
