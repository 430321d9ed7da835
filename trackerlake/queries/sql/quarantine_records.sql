SELECT DISTINCT * FROM (
    SELECT kind, sync_id, line_no, unnest(CASE WHEN json_type(doc) = 'OBJECT' THEN [
        CASE WHEN id IS NULL THEN 'bad_id' END,
        CASE WHEN number IS NULL THEN 'bad_number' END,
        CASE WHEN repo IS NULL THEN 'no_repo' END,
        CASE WHEN state IS NULL OR state NOT IN ('open', 'closed') THEN 'bad_state' END,
        CASE WHEN created_at IS NULL THEN 'bad_created_at' END,
        CASE WHEN updated_at IS NULL THEN 'bad_updated_at' END,
        CASE WHEN closed_at IS NULL AND closed_text <> 'null' THEN 'bad_closed_at' END,
        CASE WHEN kind = 'prs' AND merged_at IS NULL AND merged_text <> 'null' THEN 'bad_merged_at' END,
        CASE WHEN closed_at < created_at THEN 'closed_before_created' END
    ] ELSE ['not_object'] END) AS reason
    FROM raw_records
)
WHERE reason IS NOT NULL
