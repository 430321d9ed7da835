SELECT
    kind,
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS replies,
    count(items) AS good_replies,
    count(*) FILTER (http_status = 403) AS rate_limited,
    count(*) FILTER (items IS NULL AND http_status IS DISTINCT FROM 403) AS failed,
    coalesce(sum(len(items)), 0)::BIGINT AS elements
FROM replies
GROUP BY ALL
