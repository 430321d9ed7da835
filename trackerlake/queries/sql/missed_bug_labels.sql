SELECT repo, label, count(*) AS missed_issues, count(*) FILTER (state = 'open') AS missed_open
FROM (SELECT *, unnest(list_distinct(labels)) AS label FROM current_issues)
WHERE NOT is_bug AND contains(lower(label), 'bug')
GROUP BY repo, label
