WITH lives AS (
    SELECT
        repo, is_bug,
        coalesce(closed_at < '2025-06-30', false) AS is_closed,
        date_sub('day', created_at, CASE WHEN is_closed THEN closed_at ELSE '2025-06-30' END) AS days_open
    FROM current_issues
    WHERE created_at < '2025-06-30' AND (closed_at < created_at) IS NOT TRUE
),
steps AS (
    SELECT
        s.*,
        count(*) AS at_risk,
        count(*) FILTER (l.is_closed AND l.days_open = s.days_open) AS closures
    FROM (SELECT DISTINCT repo, is_bug, days_open FROM lives WHERE is_closed) s
    JOIN lives l ON l.repo IS NOT DISTINCT FROM s.repo AND l.is_bug = s.is_bug AND l.days_open >= s.days_open
    GROUP BY ALL
)
SELECT *, list_product(list(1 - closures / at_risk) OVER so_far) AS still_open
FROM steps
WINDOW so_far AS (PARTITION BY repo, is_bug ORDER BY days_open)
