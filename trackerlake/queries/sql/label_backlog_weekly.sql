SELECT week_start, repo, label, count(*) AS open_issues, count(*) - count(assignee) AS unassigned
FROM (SELECT *, unnest(CASE WHEN labels = [] THEN [NULL] ELSE list_distinct(labels) END) AS label FROM current_issues),
    mondays
WHERE created_at <= week_start AND (closed_at IS NULL OR closed_at::DATE > week_start)
GROUP BY ALL
