SELECT *, row_number() OVER (ORDER BY week_start DESC)::INT AS week_rank
FROM cohorts
