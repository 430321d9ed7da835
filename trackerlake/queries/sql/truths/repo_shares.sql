-- repo_segments without the segment.
SELECT
    repo,
    avg(is_bug::INT) AS bug_share,
    count(closed_at) / count(*) AS closed_share,
    count(*) FILTER (closed_at <= created_at + INTERVAL 168 HOUR) / count(*) AS fast_share
FROM current_issues
WHERE repo IS NOT NULL AND created_at IS NOT NULL
GROUP BY repo
HAVING count(*) >= 10
