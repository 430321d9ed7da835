-- The sorted values that approx_close_time_quantiles estimates from.
SELECT label, list(hours ORDER BY hours) AS hours
FROM (
    SELECT
        unnest(CASE WHEN labels = [] THEN [NULL] ELSE list_distinct(labels) END) AS label,
        date_sub('hour', created_at, closed_at) AS hours
    FROM current_issues
)
WHERE hours IS NOT NULL
GROUP BY label
