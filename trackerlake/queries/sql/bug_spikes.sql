WITH bugs AS (SELECT repo, created_at::DATE AS date FROM current_issues WHERE is_bug),
compared AS (
    SELECT
        *,
        (SELECT count(*) FROM bugs b WHERE b.repo IS NOT DISTINCT FROM d.repo AND d.date - b.date BETWEEN 1 AND 30)
            AS prior_30d
    FROM (SELECT repo, date, count(*) AS bugs_opened FROM bugs JOIN days USING (date) GROUP BY ALL) d
)
SELECT *, bugs_opened / (nullif(prior_30d, 0) / 30) AS ratio
FROM compared
WHERE bugs_opened >= 3 AND 6 * bugs_opened >= prior_30d
