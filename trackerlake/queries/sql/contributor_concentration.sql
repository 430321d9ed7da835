WITH ranked AS (
    SELECT
        repo, author, count(*) AS merged,
        row_number() OVER leading_first AS place,
        sum(merged) OVER leading_first AS so_far,
        sum(merged) OVER (PARTITION BY repo) AS total
    FROM current_prs
    WHERE merged_at IS NOT NULL AND repo IS NOT NULL AND author IS NOT NULL
    GROUP BY repo, author
    WINDOW leading_first AS (PARTITION BY repo ORDER BY count(*) DESC, author)
)
SELECT
    repo,
    sum(merged)::BIGINT AS merged_prs,
    count(*) AS authors,
    min(author) FILTER (place = 1) AS top_author,
    max(merged) / merged_prs AS top_share,
    min(place) FILTER (2 * so_far >= total) AS authors_for_half,
    min(place) FILTER (5 * so_far >= 4 * total) AS authors_for_80
FROM ranked
GROUP BY repo
