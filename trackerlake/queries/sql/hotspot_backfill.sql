SELECT
    as_of,
    row_number() OVER (PARTITION BY as_of ORDER BY opened_30d DESC, repo NULLS FIRST, label)::INT AS hotspot_rank,
    repo, label, opened_30d, closed_30d
FROM (
    SELECT
        week_start AS as_of, repo, label,
        count(*) FILTER (created_at >= week_start - 30) AS opened_30d,
        count(*) FILTER (closed_at >= week_start - 30 AND closed_at < week_start) AS closed_30d
    FROM (SELECT *, unnest(labels) AS label FROM current_issues)
    JOIN mondays ON created_at >= week_start - 60 AND created_at < week_start
    WHERE contains(label, 'bug')
    GROUP BY ALL
)
QUALIFY hotspot_rank <= 15
