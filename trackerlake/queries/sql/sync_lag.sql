SELECT
    repo,
    count(*) AS updates,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS p50_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours,
    max(hours) AS max_hours
FROM (
    SELECT repo, min(date_sub('hour', updated_at, landed_at)) AS hours
    FROM issue_rows
    WHERE id IS NOT NULL AND updated_at <= landed_at
    GROUP BY repo, id, updated_at
)
GROUP BY repo
