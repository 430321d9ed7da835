WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY repo, label) AS with_label
    FROM (
        SELECT id, repo, in_repo, unnest(list_distinct(labels)) AS label
        FROM (SELECT *, count(*) OVER (PARTITION BY repo) AS in_repo FROM current_issues)
    )
)
SELECT
    b.repo,
    b.label AS bug_label,
    o.label AS other_label,
    count(*) AS together,
    together / max(b.with_label) AS confidence,
    confidence / (max(o.with_label) / max(o.in_repo)) AS lift
FROM uses b JOIN uses o USING (id)
WHERE contains(b.label, 'bug') AND NOT contains(o.label, 'bug')
GROUP BY b.repo, b.label, o.label
HAVING together >= 2
