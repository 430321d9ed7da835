SELECT repo, number AS issue_number, title, state, created_at, closed_at, labels, author, assignee, is_bug, is_feature
FROM issue_rows
