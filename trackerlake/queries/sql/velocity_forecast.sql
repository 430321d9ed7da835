WITH weekly AS (
    SELECT
        repo,
        week,
        count(*) FILTER (kind = 'issues' AND date_trunc('week', done_at) = DATE '2025-03-31' + 7 * week) AS closed,
        count(*) FILTER (kind = 'prs' AND date_trunc('week', done_at) = DATE '2025-03-31' + 7 * week) AS merged
    FROM current_records, (SELECT range::INT AS week FROM range(1, 13))
    WHERE repo IS NOT NULL
    GROUP BY ALL
)
SELECT
    repo,
    DATE '2025-03-31' + 7 * ahead AS week_start,
    round(greatest(regr_intercept(closed, week) + regr_slope(closed, week) * ahead, 0), 6) AS closed_forecast,
    round(greatest(regr_intercept(merged, week) + regr_slope(merged, week) * ahead, 0), 6) AS merged_forecast
FROM weekly, (SELECT range::INT AS ahead FROM range(13, 17))
GROUP BY repo, ahead
