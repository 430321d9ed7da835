WITH batch AS (
    SELECT * FROM records
    WHERE kind = 'prs' AND stage = 'fetched' AND id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, sync_id DESC, page_no DESC, line_no DESC) = 1
)
SELECT
    b.id AS pr_id,
    CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    b.repo, s.state AS old_state, b.state AS new_state, s.merged_at AS old_merged_at,
    b.merged_at AS new_merged_at, b.updated_at
FROM batch b LEFT JOIN current_prs s ON s.id = b.id
WHERE s.id IS NULL OR b.updated_at > coalesce(s.updated_at, '-infinity')
