WITH objects AS (
    SELECT kind, landed_at, doc, count(*) OVER (PARTITION BY kind) AS total
    FROM raw_records WHERE json_type(doc) = 'OBJECT'
)
SELECT
    kind,
    member.key AS field,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS row_count,
    count(*) / max(total) AS share,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM objects, json_each(doc) AS member
GROUP BY ALL
