"""The corpus queries that SQL can state, stated a second time for DuckDB. The tests compare the two."""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row_no, doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (
            SELECT row_number() OVER () AS row_no, *, coalesce(string_split(text, chr(10)), [NULL]) AS parts
            FROM (SELECT doc_id, source, text FROM documents)
        )
    )
),
spread AS (SELECT content, count(DISTINCT source) AS sites FROM lines WHERE content <> '' GROUP BY content)
SELECT
    doc_id,
    source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(sites, 0) < 10), '')
    END AS text,
    count(*) FILTER (sites >= 10) AS removed_lines
FROM lines LEFT JOIN spread USING (content)
GROUP BY row_no, doc_id, source
"""
