-- The constant guess that predict_pr_cycle_time has to beat.
SELECT median(date_sub('hour', created_at, merged_at)) AS hours
FROM current_prs
WHERE merged_at >= created_at AND merged_at < '2025-05-01'
