SELECT
    id_text AS issue_id, number_text AS number, state, title, author, html_url,
    zoned_created_at AS created_at, zoned_closed_at AS closed_at, labels
FROM issue_rows
