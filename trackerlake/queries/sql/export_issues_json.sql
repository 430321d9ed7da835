SELECT
    id AS issue_id,
    to_json({
        issue_id: id, repo: repo, issue_number: number, title: title, state: state,
        created_at: strftime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
        closed_at: strftime(closed_at, '%Y-%m-%dT%H:%M:%S.%fZ'),
        labels: labels, author: author, assignee: assignee, is_bug: is_bug, is_feature: is_feature
    })::VARCHAR AS json_line
FROM current_issues
