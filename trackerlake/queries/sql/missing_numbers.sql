SELECT
    repo,
    lag(number, 1, 0) OVER (PARTITION BY repo ORDER BY number) + 1 AS first_missing,
    number - 1 AS last_missing,
    number - first_missing AS missing_count
FROM (SELECT DISTINCT repo, number FROM raw_records WHERE repo IS NOT NULL AND number >= 1)
QUALIFY missing_count > 0
