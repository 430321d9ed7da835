SELECT
    kind,
    repo,
    count(*) AS raw_rows,
    count(*) - count(id) AS rows_without_id,
    count(done_at) AS raw_done,
    count(id) FILTER (place = 1) AS current_records,
    count(id) FILTER (place = 1 AND done_at IS NOT NULL) AS current_done,
    raw_done / nullif(current_done, 0) AS inflation
FROM (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY recency DESC) AS place FROM raw_records)
GROUP BY kind, repo
