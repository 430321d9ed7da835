WITH lives AS (
    SELECT id, repo, created_at, coalesce(merged_at, closed_at, 'infinity') AS ended_at
    FROM current_prs WHERE ended_at > created_at
),
at_starts AS (
    SELECT a.id, a.repo, a.created_at, count(*) AS open_then
    FROM lives a JOIN lives b
        ON b.repo IS NOT DISTINCT FROM a.repo AND b.created_at <= a.created_at AND a.created_at < b.ended_at
    GROUP BY ALL
)
SELECT repo, count(*) AS prs, max(open_then) AS peak_open,
    first(created_at ORDER BY open_then DESC, created_at) AS first_peak_at
FROM at_starts
GROUP BY repo
