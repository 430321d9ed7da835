WITH RECURSIVE parents AS (
    SELECT c.id, c.repo, min(p.id) AS parent_id
    FROM current_issues c JOIN current_issues p ON p.repo = c.repo AND p.number = c.duplicate_of
    GROUP BY c.id, c.repo
    HAVING parent_id <> c.id
),
descendants AS (
    SELECT id, parent_id AS root_id, 1 AS depth FROM parents WHERE parent_id NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT p.id, d.root_id, d.depth + 1 FROM descendants d JOIN parents p ON p.parent_id = d.id
)
SELECT id AS issue_id, repo, parent_id, root_id, depth, root_id IS NULL AS ends_in_cycle
FROM parents LEFT JOIN descendants USING (id)
