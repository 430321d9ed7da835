WITH both_states AS (
    SELECT DATE '2025-06-30' AS as_of, repo, created_at, closed_at FROM current_issues
    UNION ALL
    SELECT DATE '2025-07-07', repo, created_at, closed_at
    FROM records
    WHERE kind = 'issues' AND stage IN ('loaded', 'landed') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY recency DESC, stage = 'loaded' DESC) = 1
),
backlogs AS (
    SELECT
        as_of, date, repo,
        {
            opened_today: count(*) FILTER (created_at::DATE = date),
            closed_today: count(*) FILTER (closed_at::DATE = date),
            open_issues: count(*) FILTER (created_at <= date AND (closed_at IS NULL OR closed_at::DATE > date))
        } AS counts
    FROM both_states JOIN (SELECT DATE '2025-01-01' + range::INT AS date FROM range(365)) ON date <= as_of
    GROUP BY as_of, date, repo
)
SELECT n.date, n.repo, CASE WHEN o.date IS NULL THEN 'inserted' ELSE 'updated' END AS action, unnest(n.counts)
FROM backlogs n LEFT JOIN backlogs o ON o.as_of < n.as_of AND o.date = n.date AND o.repo IS NOT DISTINCT FROM n.repo
WHERE n.as_of = '2025-07-07' AND n.counts IS DISTINCT FROM o.counts
