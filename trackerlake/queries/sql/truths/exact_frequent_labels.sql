-- The counts that approx_frequent_labels estimates.
SELECT label, count(*) AS issues, sum(issues) OVER ()::BIGINT AS total_uses
FROM (SELECT unnest(list_distinct(labels)) AS label FROM current_issues)
GROUP BY label
QUALIFY issues >= 0.005 * total_uses
