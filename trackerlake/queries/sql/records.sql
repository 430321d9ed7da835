-- The typed records that all other statements read. Times are UTC, held without a zone.
WITH requests AS (
    SELECT
        sync_id,
        repo,
        make_timestamp(epoch_us(requested_at)) AS asked_at,
        CASE WHEN since <> '' THEN since ELSE strftime(asked_at, '%Y-%m-%d') END AS tag,
        CASE
            WHEN since IS NULL OR since = '' THEN (asked_at::DATE - 7)::TIMESTAMP
            WHEN since SIMILAR TO '\d{4}-\d\d-\d\d' AND since >= '0001' THEN try_cast(since AS TIMESTAMP)
        END AS cutoff
    FROM sync_requests
),

-- Every attempt once. The items are null unless the reply is good.
replies AS (
    SELECT
        kind, sync_id, page_no, attempt, http_status,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE WHEN http_status = 200 AND json_valid(response) THEN
            CASE WHEN json_type(response) = 'ARRAY' THEN json_extract(response, '$[*]') END
        END AS items
    FROM (SELECT 'issues' AS kind, * FROM issue_pages UNION SELECT 'prs', * FROM pr_pages)
),
final_replies AS (
    SELECT * FROM replies QUALIFY attempt = max(attempt) OVER (PARTITION BY kind, sync_id, page_no)
),

files AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM landing_files
    WHERE kind IN ('issues', 'prs')
),
filled_lines AS (
    SELECT *, CASE WHEN json_valid(line) THEN NOT json_exists(line, '$.payload') ELSE true END AS is_bad
    FROM (
        SELECT
            * EXCLUDE (content),
            unnest(string_split(content, chr(10))) AS line,
            generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_no
        FROM files
    )
    WHERE regexp_matches(line, '[^ \t\r]')
),
checked_files AS (
    SELECT
        f.* EXCLUDE (content),
        count(l.line_no) AS line_count,
        count(*) FILTER (l.is_bad) AS bad_lines,
        min(l.line_no) FILTER (l.is_bad) AS first_bad_line
    FROM files f LEFT JOIN filled_lines l USING (sync_id, kind)
    GROUP BY ALL
),

-- The JSON of every record that is loaded, landed, rejected with its file, or fetched.
-- On a page, line_no is the place in the array.
payloads AS (
    SELECT
        'loaded' AS stage, kind, sync_id, NULL::INT AS page_no, line_no, repo AS synced_repo,
        make_timestamp(epoch_us(landed_at)) AS landed_at,
        CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM (SELECT 'issues' AS kind, * FROM raw_issues UNION ALL SELECT 'prs', * FROM raw_prs)
    UNION ALL
    SELECT
        CASE WHEN bool_or(is_bad) OVER (PARTITION BY sync_id, kind) THEN 'rejected' ELSE 'landed' END,
        kind, sync_id, NULL, line_no, repo, landed_at,
        CASE WHEN NOT is_bad THEN (line -> '$.payload')::VARCHAR END
    FROM filled_lines
    UNION ALL
    SELECT * FROM (
        SELECT 'fetched', kind, sync_id, page_no, generate_subscripts(items, 1)::INT, repo, NULL,
            unnest(items)::VARCHAR AS item
        FROM final_replies LEFT JOIN requests USING (sync_id)
    )
    WHERE json_type(item) = 'OBJECT'
),
texts AS (
    SELECT
        *,
        [
            CASE WHEN json_type(value) NOT IN ('OBJECT', 'ARRAY') THEN value ->> '$' END
            FOR value IN json_extract(doc, [
                '$.title', '$.body', '$.state', '$.html_url', '$.user.login', '$.assignee.login',
                '$.repository.full_name', '$.base.repo.full_name',
                '$.id', '$.number', '$.additions', '$.deletions', '$.changed_files',
                '$.created_at', '$.updated_at', '$.closed_at', '$.merged_at'
            ])
        ] AS text,
        [CASE WHEN t SIMILAR TO '[+-]?\d+' THEN try_cast(t AS BIGINT) END FOR t IN text[9:13]] AS integers,
        [
            CASE WHEN t SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)'
                AND t >= '0001'
                THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ)))
            END
            FOR t IN text[14:17]
        ] AS times,
        [
            (name ->> '$') FOR name IN json_extract(doc, '$.labels[*].name')
            IF json_type(name) NOT IN ('OBJECT', 'ARRAY', 'NULL')
        ] AS label_names
    FROM payloads
),
records AS (
    SELECT
        stage, kind, sync_id, page_no, line_no, synced_repo, landed_at, doc,
        text[1] AS title, text[2] AS body, text[3] AS state, text[4] AS html_url,
        text[5] AS author, text[6] AS assignee,
        CASE kind WHEN 'issues' THEN coalesce(text[7], synced_repo) ELSE text[8] END AS repo,
        text[9] AS id_text, text[10] AS number_text, text[16] AS closed_text, text[17] AS merged_text,
        integers[1] AS id, integers[2] AS number,
        integers[3] AS additions, integers[4] AS deletions, integers[5] AS changed_files,
        times[1] AS zoned_created_at, times[3] AS zoned_closed_at,
        CASE WHEN text[14] LIKE '%Z' THEN times[1] END AS created_at,
        CASE WHEN text[15] LIKE '%Z' THEN times[2] END AS updated_at,
        CASE WHEN text[16] LIKE '%Z' THEN times[3] END AS closed_at,
        CASE WHEN text[17] LIKE '%Z' AND kind = 'prs' THEN times[4] END AS merged_at,
        CASE kind WHEN 'issues' THEN closed_at ELSE merged_at END AS done_at,
        date_sub('hour', created_at, merged_at) / 24 AS cycle_days,
        coalesce(label_names, []) AS labels,
        kind = 'issues' AND len([l FOR l IN labels IF contains(l, 'bug')]) > 0 AS is_bug,
        kind = 'issues' AND len([l FOR l IN labels IF contains(l, 'feature')]) > 0 AS is_feature,
        json_exists(doc, '$.pull_request') AS is_pull_request,
        regexp_extract_all(body, '\B#(\d{1,18})\b', 1)::BIGINT[] AS mentions,
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_body,
        regexp_extract_all(lower_body, '\b(?:close[sd]?|fix(?:e[sd])?|resolve[sd]?) #(\d{1,18})\b', 1)::BIGINT[]
            AS closes,
        regexp_extract_all(lower_body, '\bduplicate of #(\d{1,18})\b', 1)[1]::BIGINT AS duplicate_of,
        regexp_extract_all(lower_body, '\bblocked by #(\d{1,18})\b', 1)::BIGINT[] AS blocked_by,
        (coalesce(updated_at, '-infinity'), sync_id, line_no) AS recency
    FROM texts
),
raw_records AS (SELECT * FROM records WHERE stage = 'loaded'),
issue_rows AS (SELECT * FROM raw_records WHERE kind = 'issues'),
pr_rows AS (SELECT * FROM raw_records WHERE kind = 'prs'),
current_records AS (
    SELECT * FROM raw_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY recency DESC) = 1
),
current_issues AS (SELECT * FROM current_records WHERE kind = 'issues'),
current_prs AS (SELECT * FROM current_records WHERE kind = 'prs'),

-- The requests that have pages, and the records that the successful ones keep.
syncs AS (
    SELECT sync_id, repo, tag, asked_at, cutoff, bool_and(items IS NOT NULL AND cutoff IS NOT NULL) AS is_ok
    FROM requests JOIN final_replies USING (sync_id)
    GROUP BY ALL
),
synced_records AS (
    SELECT r.*
    FROM records r JOIN syncs s USING (sync_id)
    WHERE stage = 'fetched' AND is_ok AND (kind = 'prs' OR NOT is_pull_request AND updated_at >= cutoff)
),

days AS (SELECT DATE '2025-01-01' + range::INT AS date FROM range(181)),
mondays AS (SELECT DATE '2025-01-06' + 7 * range::INT AS week_start FROM range(26)),

-- The metric tables that the digests report on.
velocity AS (
    SELECT
        w.week_start,
        r.repo,
        (
            SELECT count(*) FROM issue_rows i
            WHERE i.repo IS NOT DISTINCT FROM r.repo AND date_trunc('week', i.closed_at) = w.week_start
                AND i.closed_at::DATE BETWEEN '2025-01-01' AND '2025-06-30'
        ) AS issues_closed,
        (SELECT count(*) FROM pr_rows p WHERE p.repo = r.repo AND date_trunc('week', p.merged_at) = w.week_start)
            AS prs_merged
    FROM (SELECT DISTINCT repo FROM issue_rows) r,
        (SELECT DISTINCT date_trunc('week', date)::DATE AS week_start FROM days) w
),
cohorts AS (
    SELECT
        date_trunc('week', zoned_created_at)::TIMESTAMP AS week_start,
        count(*) FILTER (state = 'open') AS opened_count,
        count(*) FILTER (date_trunc('week', zoned_closed_at) = date_trunc('week', zoned_created_at))
            AS closed_in_same_week
    FROM issue_rows
    WHERE zoned_created_at IS NOT NULL
    GROUP BY ALL
),
hotspots AS (
    SELECT
        repo,
        label,
        count(*) FILTER (created_at >= '2025-05-31') AS opened_30d,
        count(*) FILTER (closed_at >= '2025-05-31') AS closed_30d,
        quantile_disc(date_sub('day', created_at, closed_at), 0.5) AS median_close_days
    FROM (SELECT *, unnest(labels) AS label FROM issue_rows)
    WHERE contains(label, 'bug') AND created_at >= '2025-05-01'
    GROUP BY ALL
),
prompts AS (
    SELECT
        *,
        e'You are an EM assistant.\nReturn a 3-5 sentence summary + 3 risks + 3 priorities.\nJSON data:\n'
            || json_report || e'\n' AS prompt
    FROM (
        SELECT repo, to_json({weekly_velocity: [v], bug_hotspots: leaders})::VARCHAR AS json_report
        FROM velocity v
        LEFT JOIN (SELECT repo, list(h ORDER BY opened_30d DESC, label)[:15] AS leaders FROM hotspots h GROUP BY repo)
            USING (repo)
        WHERE week_start = '2025-06-23' AND repo IS NOT NULL
    )
)
