-- predict_issue_closure without its prediction.
SELECT
    id AS issue_id,
    CASE WHEN created_at < '2025-05-31' THEN (closed_at <= created_at + INTERVAL 720 HOUR) IS TRUE END AS closed_in_30d
FROM current_issues
WHERE created_at >= '2025-05-01'
