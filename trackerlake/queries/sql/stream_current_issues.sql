SELECT
    repo,
    count(*) AS issues,
    count(*) FILTER (state = 'open') AS open_issues,
    count(*) FILTER (state = 'open' AND is_bug) AS open_bugs,
    count(*) FILTER (state = 'open' AND assignee IS NULL) AS open_unassigned
FROM current_issues
GROUP BY repo
