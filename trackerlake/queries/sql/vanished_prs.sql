WITH listed AS (
    SELECT
        r.repo, sync_id, asked_at, id, state,
        dense_rank() OVER (PARTITION BY r.repo ORDER BY asked_at, sync_id) AS listing
    FROM pr_rows JOIN requests r USING (sync_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_id, id ORDER BY recency DESC) = 1
),
listings AS (SELECT DISTINCT repo, sync_id, asked_at, listing FROM listed)
SELECT
    l.sync_id,
    had.id AS pr_id,
    l.repo,
    l.asked_at AS missing_at,
    had.state AS last_state,
    coalesce(min(back.listing), (SELECT max(listing) + 1 FROM listings a WHERE a.repo = l.repo)) - l.listing
        AS listings_missed,
    min(back.asked_at) AS returned_at
FROM listings l
JOIN listed had ON had.repo = l.repo AND had.listing = l.listing - 1
LEFT JOIN listed back ON back.repo = l.repo AND back.id = had.id AND back.listing >= l.listing
GROUP BY l.sync_id, had.id, l.repo, l.asked_at, had.state, l.listing
HAVING min(back.listing) IS DISTINCT FROM l.listing
