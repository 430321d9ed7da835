SELECT section, repo, label, hotspot_rank, issues_closed, prs_merged, opened_30d, closed_30d
FROM (
    SELECT 'weekly_velocity' AS section, * FROM velocity WHERE week_start = '2025-06-23'
    UNION ALL BY NAME
    SELECT 'bug_hotspots' AS section, *,
        row_number() OVER (ORDER BY opened_30d DESC, repo NULLS FIRST, label)::INT AS hotspot_rank
    FROM hotspots
    QUALIFY hotspot_rank <= 15
)
