SELECT kind, synced_repo AS repo, count(DISTINCT sync_id) AS file_count, count(*) AS raw_rows,
    max(landed_at) AS last_landed_at
FROM records
WHERE stage = 'landed'
GROUP BY kind, synced_repo
