SELECT
    date_trunc('week', done_at)::DATE AS week_start,
    repo,
    count(*) FILTER (kind = 'issues') AS issues_closed,
    count(*) FILTER (kind = 'prs') AS prs_merged
FROM current_records
WHERE done_at IS NOT NULL
GROUP BY ALL
