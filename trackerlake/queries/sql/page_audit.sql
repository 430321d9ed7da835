SELECT
    sync_id,
    kind,
    count(*) AS page_count,
    count(*) FILTER (attempt > 1) AS retried_pages,
    count(*) FILTER (items IS NULL) AS failed_pages,
    max(page_no) - count(*) AS missing_pages,
    coalesce(sum(len(items)), 0)::BIGINT AS elements,
    failed_pages = 0 AND missing_pages = 0 AND last(len(items) ORDER BY page_no) < 100 AS is_complete
FROM final_replies
GROUP BY sync_id, kind
