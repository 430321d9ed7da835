SELECT
    repo,
    date_trunc('month', merged_at)::DATE AS month_start,
    count(*) AS merged_prs,
    list(cycle_days ORDER BY cycle_days)[(count(*) + 1) // 2] AS p50_days,
    list(cycle_days ORDER BY cycle_days)[(9 * count(*) + 9) // 10] AS p90_days,
    avg(date_sub('hour', created_at, merged_at)) / 24 AS mean_days
FROM current_prs
WHERE cycle_days IS NOT NULL
GROUP BY repo, month_start
