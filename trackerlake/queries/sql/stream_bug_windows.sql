SELECT created_at::DATE - days_back AS window_start, window_start + 30 AS window_end, repo, label,
    count(DISTINCT id) AS bugs_opened
FROM (SELECT *, unnest(labels) AS label FROM issue_rows), (SELECT range::INT AS days_back FROM range(30))
WHERE created_at IS NOT NULL AND contains(label, 'bug')
GROUP BY window_start, repo, label
HAVING bugs_opened >= 5
