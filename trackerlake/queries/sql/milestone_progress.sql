SELECT
    repo,
    milestone_number,
    first(milestone_title ORDER BY updated_at DESC NULLS LAST, id DESC) AS title,
    count(*) AS issues,
    count(*) FILTER (NOT is_done) AS remaining,
    count(*) FILTER (NOT is_done AND is_bug) AS remaining_bugs,
    (issues - remaining) / issues AS done_share,
    count(*) FILTER (is_done AND closed_at >= '2025-05-31') AS closed_30d,
    CASE WHEN remaining = 0 THEN 0 WHEN closed_30d > 0 THEN ceil(30 * remaining / closed_30d) END::BIGINT
        AS days_to_finish
FROM (
    SELECT
        *,
        CASE WHEN (doc ->> '$.milestone.number') SIMILAR TO '[+-]?\d+'
            THEN try_cast(doc ->> '$.milestone.number' AS BIGINT)
        END AS milestone_number,
        CASE WHEN json_type(doc, '$.milestone.title') NOT IN ('OBJECT', 'ARRAY')
            THEN doc ->> '$.milestone.title'
        END AS milestone_title,
        coalesce(closed_at < '2025-06-30', false) AS is_done
    FROM current_issues
)
WHERE milestone_number IS NOT NULL
GROUP BY repo, milestone_number
