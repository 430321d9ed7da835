-- predict_pr_cycle_time without its prediction.
SELECT id AS pr_id, CASE WHEN merged_at >= created_at THEN date_sub('hour', created_at, merged_at) END AS actual_hours
FROM current_prs
WHERE created_at >= '2025-05-01'
