"""Record kinds and input table schemas."""

ISSUES = "issues"
PRS = "prs"
KINDS = (ISSUES, PRS)

# JSON schemas for a fetched page and for a single line of a landing file.
PAGE_JSON_SCHEMA = "array<variant>"
ENVELOPE_JSON_SCHEMA = "struct<payload variant>"

REQUESTS_SCHEMA = "sync_id bigint, repo string, since string, requested_at timestamp"
PAGES_SCHEMA = "sync_id bigint, page_no int, attempt int, fetched_at timestamp, http_status int, response string"
FILES_SCHEMA = "sync_id bigint, kind string, repo string, tag string, landed_at timestamp, content string"
RAW_SCHEMA = (
    "sync_id bigint, line_no int, repo string, landed_at timestamp, payload string"
)

INPUT_SCHEMAS = {
    "sync_requests": REQUESTS_SCHEMA,
    "issue_pages": PAGES_SCHEMA,
    "pr_pages": PAGES_SCHEMA,
    "landing_files": FILES_SCHEMA,
    "raw_issues": RAW_SCHEMA,
    "raw_prs": RAW_SCHEMA,
}
FETCH_TABLES = ("sync_requests", "issue_pages", "pr_pages")
