SELECT
    date_trunc('month', created_at)::DATE AS month_start,
    level,
    CASE WHEN level <> 'all' THEN split_part(c.repo, '/', 1) END AS owner,
    CASE WHEN level = 'repo' THEN c.repo END AS repo,
    count(*) FILTER (kind = 'issues') AS issues_opened,
    count(*) FILTER (is_bug) AS bugs_opened,
    count(*) FILTER (is_feature) AS features_opened,
    count(*) FILTER (kind = 'prs') AS prs_opened,
    count(DISTINCT author) AS authors
FROM current_records c, (VALUES ('repo'), ('owner'), ('all')) levels(level)
WHERE c.repo IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
