WITH newest AS (
    SELECT * FROM (
        SELECT * FROM raw_records
        UNION ALL
        SELECT * REPLACE (row_number() OVER (PARTITION BY kind, sync_id ORDER BY page_no, line_no) AS line_no)
        FROM synced_records
    )
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY updated_at DESC NULLS LAST, sync_id DESC, line_no DESC, stage = 'loaded' DESC
    ) = 1
),
leaders AS (
    SELECT repo, label
    FROM (SELECT *, unnest(labels) AS label FROM newest WHERE kind = 'issues')
    WHERE contains(label, 'bug') AND created_at >= '2025-05-15'
    GROUP BY repo, label
    ORDER BY count(*) FILTER (created_at >= '2025-06-14') DESC, repo NULLS FIRST, label
    LIMIT 15
)
SELECT
    repo,
    count(*) FILTER (kind = 'issues' AND date_trunc('week', closed_at) = '2025-07-07') AS issues_closed,
    count(repo) FILTER (date_trunc('week', merged_at) = '2025-07-07') AS prs_merged,
    count(*) FILTER (
        kind = 'issues' AND created_at <= '2025-07-14' AND (closed_at IS NULL OR closed_at::DATE > '2025-07-14')
    ) AS open_issues,
    (SELECT count(*) FROM leaders l WHERE l.repo IS NOT DISTINCT FROM n.repo) AS top_hotspots
FROM newest n
GROUP BY repo
HAVING bool_or(kind = 'issues')
