WITH covers AS (SELECT * FROM requests WHERE cutoff <= asked_at)
SELECT a.repo, a.asked_at AS gap_start, min(b.cutoff) AS gap_end, date_sub('hour', gap_start, gap_end) AS gap_hours
FROM covers a JOIN covers b ON b.repo = a.repo AND b.asked_at > a.asked_at
GROUP BY a.repo, a.asked_at
HAVING gap_end > gap_start
