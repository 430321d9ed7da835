SELECT
    CASE
        WHEN lines IS NULL OR additions < 0 OR deletions < 0 THEN 'unknown'
        WHEN lines < 10 THEN 'xs'
        WHEN lines < 100 THEN 's'
        WHEN lines < 1000 THEN 'm'
        ELSE 'l'
    END AS size_class,
    count(*) AS prs,
    count(merged_at) AS merged_prs,
    count(closed_at) FILTER (merged_at IS NULL) AS abandoned_prs,
    prs - merged_prs - abandoned_prs AS open_prs,
    merged_prs / nullif(merged_prs + abandoned_prs, 0) AS merge_rate,
    quantile_disc(cycle_days, 0.5) AS median_cycle_days
FROM (SELECT *, additions::HUGEINT + deletions AS lines FROM current_prs)
GROUP BY size_class
