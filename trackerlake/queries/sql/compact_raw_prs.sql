SELECT
    sync_id, line_no, repo,
    make_timestamp(epoch_us(min(landed_at) OVER same)) AS first_landed_at,
    make_timestamp(epoch_us(max(landed_at) OVER same)) AS last_landed_at,
    count(*) OVER same AS copies
FROM raw_prs
WINDOW same AS (PARTITION BY repo, payload)
QUALIFY row_number() OVER (same ORDER BY sync_id DESC, line_no DESC) = 1
