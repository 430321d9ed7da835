SELECT sync_id, kind, count(DISTINCT line_no) AS line_count, count(*) AS raw_rows, raw_rows - line_count AS surplus_rows
FROM raw_records
GROUP BY sync_id, kind
HAVING surplus_rows > 0
