WITH weekly AS (
    SELECT
        repo,
        week_start,
        count(*) FILTER (kind = 'issues' AND date_trunc('week', done_at) = week_start) AS issues_closed,
        count(*) FILTER (kind = 'prs' AND date_trunc('week', done_at) = week_start) AS prs_merged
    FROM current_records, mondays
    WHERE repo IS NOT NULL AND week_start <= '2025-06-23'
    GROUP BY ALL
)
SELECT
    *,
    issues_closed - lag(issues_closed) OVER weeks AS closed_change,
    prs_merged - lag(prs_merged) OVER weeks AS merged_change,
    avg(issues_closed) OVER (weeks ROWS 3 PRECEDING) AS closed_avg_4w,
    avg(prs_merged) OVER (weeks ROWS 3 PRECEDING) AS merged_avg_4w
FROM weekly
WINDOW weeks AS (PARTITION BY repo ORDER BY week_start)
