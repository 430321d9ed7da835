SELECT to_json({
    weekly_velocity: (
        SELECT list(c)
        FROM (SELECT * REPLACE (strftime(week_start, '%Y-%m-%dT%H:%M:%SZ') AS week_start) FROM cohorts) c
        WHERE week_start = '2025-06-23T00:00:00Z'
    ),
    bug_hotspots: (SELECT list(h ORDER BY opened_30d DESC, repo NULLS FIRST, label)[:15] FROM hotspots h)
})::VARCHAR AS json_report
