WITH RECURSIVE links AS (
    SELECT a.repo, a.number AS one, b.number AS other
    FROM (SELECT *, unnest(mentions) AS mentioned FROM current_records) a
    JOIN current_records b ON b.repo = a.repo AND b.number = a.mentioned AND b.number <> a.number
),
both_ways AS (SELECT * FROM links UNION SELECT repo, other, one FROM links),
connected AS (
    SELECT * FROM both_ways
    UNION
    SELECT c.repo, c.one, l.other FROM connected c JOIN both_ways l ON l.repo = c.repo AND l.one = c.other
)
SELECT repo, one AS number, min(other) AS group_number, count(*) AS group_size
FROM connected
GROUP BY repo, one
