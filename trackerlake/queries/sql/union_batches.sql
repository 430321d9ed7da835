SELECT
    synced_repo AS repo,
    count(*) FILTER (stage = 'loaded') AS loaded_rows,
    count(*) FILTER (stage = 'landed') AS landed_rows,
    count(*) FILTER (stage = 'fetched') AS fetched_rows,
    count(*) AS total_rows,
    count(DISTINCT id) AS distinct_issues
FROM records
WHERE kind = 'issues' AND stage <> 'rejected' AND NOT (stage = 'fetched' AND is_pull_request)
GROUP BY synced_repo
