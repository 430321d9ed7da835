SELECT
    repo,
    count(*) FILTER (kind = 'issues') AS issue_rows,
    count(*) FILTER (kind = 'prs') AS pr_rows,
    count(*) FILTER (is_current AND kind = 'issues' AND state = 'open') AS open_issues,
    count(*) FILTER (is_current AND is_bug AND state = 'open') AS open_bugs,
    count(*) FILTER (is_current AND kind = 'prs' AND state = 'open') AS open_prs,
    count(merged_at) FILTER (is_current) AS merged_prs
FROM (
    SELECT
        *,
        id IS NOT NULL AND row_number() OVER (
            PARTITION BY kind, id ORDER BY updated_at DESC NULLS LAST, sync_id DESC, line_no DESC, stage = 'loaded' DESC
        ) = 1 AS is_current
    FROM (
        SELECT * FROM raw_records
        UNION ALL
        SELECT * REPLACE (row_number() OVER (PARTITION BY kind, sync_id ORDER BY page_no, line_no) AS line_no)
        FROM synced_records
    )
)
GROUP BY repo
