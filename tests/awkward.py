"""Generator for small input tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed JSON. Values are sampled from small
pools so that ties, duplicate numbers, cycles and exact boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta

from tests.tables import parse_utc

REPO_NAMES = ["big/repo"] * 5 + [
    "a_b/c",
    "a/b_c",
    "A/b_c",
    "größe/文書",
    "ownerless",
    'odd "name"/x=y%2F',
    "",
]
LABELS = ["bug"] * 4 + [
    "debug",
    "Bug",
    " bug",
    "🐛 bug",
    "feature",
    "bugfeature",
    "ui",
    "ui",
    "[wip]",
    "a,b",
    "",
]
USER_LOGINS = ["bot[bot]"] * 3 + ["ada", "Ada", "zoë", "𝒵", "ｚ", "kim", "", "{x}"]
PHRASES = [
    "Fixes",
    "closes",
    "RESOLVED",
    "prefixes",
    "fix ",
    "Duplicate of",
    "blocked by",
    "Blocked BY",
    "see",
    "é",
]
BASE_TIMESTAMPS = [
    *(
        "2024-12-02",
        "2024-12-30",
        "2025-01-01",
        "2025-01-06",
        "2025-03-09",
        "2025-04-07",
        "2025-05-01",
    ),
    *(
        "2025-05-15",
        "2025-05-31",
        "2025-06-14",
        "2025-06-23",
        "2025-06-30",
        "2025-07-07",
        "2025-07-14",
    ),
]
TIME_OFFSETS = [timedelta(0)] * 4 + [
    *(
        timedelta(microseconds=1),
        timedelta(microseconds=-1),
        timedelta(minutes=30),
        timedelta(minutes=-90),
    ),
    *(timedelta(hours=12), timedelta(days=1), timedelta(days=-1), timedelta(days=7)),
]
BAD_TIMES = [
    *(
        None,
        "null",
        "unknown",
        1741000000,
        {"at": "2025-03-01T10:00:00Z"},
        "2025-03-01",
        "2025-02-30T10:00:00Z",
    ),
    *(
        "2025-06-23T01:30:00+02:00",
        "2025-06-29T23:00:00-00:30",
        "2025-03-01T10:00:00",
        "2025-03-01T10:00:00Z\n",
    ),
    *(
        "2025-03-01T24:00:00Z",
        "2025-03-01T23:59:60Z",
        "2025-06-24T10:00:00.123456789Z",
        "2031-01-01T00:00:00Z",
    ),
]
BAD_INTEGERS = [
    None,
    "7",
    "+7",
    "007",
    " 7",
    "7\n",
    "٧",
    2.5,
    "2.5",
    True,
    [7],
    -3,
    0,
    2**63 - 1,
    2**63,
    70_000,
]
BAD_TEXTS = [
    None,
    12,
    False,
    {"a": 1},
    ["open"],
    "[Bug] x",
    '{"a":1}',
    'line\nbreak\t"\\/',
    "CLOSED",
    " open",
]
FORMAT_SENSITIVE_NUMBERS = [
    *(
        "12.50",
        "-0",
        "-0.0",
        "1234567.123456789012",
        "0.1234567890123456789",
        "12345678901234567890.5",
        "12345678.5",
    ),
    "1" * 50,
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"moved"',
    "7",
    '{"id":1',
    '{"id":1} x',
    '{"id":1},{"id":2}',
    "{'id':1}",
]
BAD_LINES = [
    '{"record":{"id":1}}',
    "[1,2]",
    "cut off",
    '{"payload":{"id":1}} x',
    '{"payload":1}{"payload":2}',
    "\f",
]
EDGE_CASE_LINES = [
    "",
    " \t\r",
    '{"payload":null}',
    '{"payload":"{\\"id\\":1}"}',
    '{"x":1,"payload":{"id":3}}\r',
]
BAD_RESPONSES = [
    (403, '{"message":"slow down"}'),
    (502, "<html>"),
    (None, None),
    (200, '[{"id":1'),
    (200, "[] x"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        name: []
        for name in (
            "raw_issues",
            "raw_prs",
            "landing_files",
            "issue_pages",
            "pr_pages",
        )
    }
    requests = [generator.request(sync_id) for sync_id in range(1, 141)]
    for sync_id, repo, _, requested_at in requests[:130]:
        for kind, pages_table in (("issues", "issue_pages"), ("prs", "pr_pages")):
            # A few syncs appear in multiple ingestion stages so that record versions can tie on every sort key.
            if sync_id <= 70:
                tables[f"raw_{kind}"] += generator.raw_rows(
                    kind, sync_id, repo, requested_at
                )
            if 65 < sync_id <= 95:
                tables["landing_files"].append(
                    generator.landing_file(kind, sync_id, repo)
                )
            if sync_id > 95 or sync_id <= 3:
                tables[pages_table] += generator.replies(kind, sync_id, requested_at)
    tables["landing_files"].append(
        (
            999,
            "comments",
            "a/x",
            "2025-07-01",
            parse_utc("2025-07-01"),
            '{"payload":{}}',
        )
    )
    for rows in tables.values():
        rows += generator.random.sample(rows, len(rows) // 10)
        generator.random.shuffle(rows)
    return {
        **tables,
        "sync_requests": [request for request in requests if request[0] % 25],
    }


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return (
            self.pick(edge_cases) if self.random.random() < edge_case_rate else default
        )

    def instant(self) -> datetime:
        return parse_utc(self.pick(BASE_TIMESTAMPS)) + self.pick(TIME_OFFSETS)

    def time(self):
        return self.mostly(f"{self.instant().isoformat()}Z", BAD_TIMES)

    def person(self):
        return self.mostly(
            {"login": self.pick(USER_LOGINS)},
            [None, None, "ada", {"login": {"a": 1}}, {}],
            0.25,
        )

    def body(self):
        suffixes = ["", "", "", ".", "x", "_", "é"]
        mentions = (
            f"{self.pick(PHRASES)} #{self.random.randint(1, 30)}{self.pick(suffixes)}"
            for _ in range(self.pick(range(4)))
        )
        return self.mostly(
            "\n".join(mentions),
            [None, "a#1 ##2 #03", "fixes #1234567890123456789", {"a": "fixes #1"}],
        )

    def record(self, kind: str, repo: str) -> dict:
        record = {
            "id": self.mostly(
                self.mostly(self.random.randint(1, 400), [7], 0.2), BAD_INTEGERS, 0.04
            ),
            "number": self.mostly(self.random.randint(1, 30), BAD_INTEGERS),
            "title": self.mostly(self.pick(["Crash on save", "Größe"]), BAD_TEXTS, 0.3),
            "state": self.mostly(self.pick(["open", "closed"]), BAD_TEXTS),
            "html_url": "https://example.test/1",
            "user": self.person(),
            "body": self.body(),
            "created_at": self.time(),
            "updated_at": self.time(),
            "closed_at": self.pick([None, self.time()]),
            "milestone": self.pick(
                [None, {"id": 9, "title": "nested", "pull_request": {}}]
            ),
        }
        if record["milestone"]:
            number = (
                record["number"] % 3
                if isinstance(record["number"], int)
                else record["number"]
            )
            record["milestone"] = record["milestone"] | {
                "number": number,
                "title": record["title"],
            }
        repository = self.mostly(
            {"full_name": repo},
            [None, {"full_name": "big/repo"}, {"full_name": []}, "text"],
            0.2,
        )
        if kind == "issues":
            bad_labels = [None, "bug", {"id": 1}, {"name": 5}, {"name": ["bug"]}]
            labels = [
                self.mostly({"name": self.pick(LABELS)}, bad_labels)
                for _ in range(self.pick(range(5)))
            ]
            record |= {"repository": repository, "assignee": self.person()}
            record |= {"labels": self.mostly(labels, [None, "bug", {"name": "bug"}])}
        else:
            diff_stats = {
                key: self.pick([0, 1, 9, 50, 99, 500])
                for key in ("additions", "deletions", "changed_files")
            }
            record |= {
                key: self.mostly(count, BAD_INTEGERS, 0.2)
                for key, count in diff_stats.items()
            }
            record |= {
                "base": {"repo": repository},
                "merged_at": self.mostly(self.time(), [None], 0.3),
            }
        return {
            key: value for key, value in record.items() if self.random.random() > 0.01
        }

    def request(self, sync_id: int) -> tuple:
        since_edge_cases = [
            "2025-02-30",
            "yesterday",
            "2025-6-1",
            "2025-06-01 ",
            "2031-01-01",
        ]
        since = self.mostly(
            self.pick([None, "", "2025-05-01", "2025-05-01", "2025-06-23"]),
            since_edge_cases,
        )
        return sync_id, self.pick(REPO_NAMES), since, self.instant()

    def raw_rows(
        self, kind: str, sync_id: int, repo: str, landed_at: datetime
    ) -> list[tuple]:
        def generate_payload():
            json_options = self.pick(
                [{}, {"ensure_ascii": False}, {"indent": 1, "sort_keys": True}]
            )
            text = json.dumps(self.record(kind, repo), **json_options)
            return self.mostly(
                text.replace("bug", "b\\u0075g") if "indent" in json_options else text,
                NON_OBJECT_PAYLOADS,
                0.04,
            )

        synced_repo = self.mostly(repo, [None], 0.2)
        return [
            (sync_id, line_no, synced_repo, landed_at, generate_payload())
            for line_no in range(1, self.random.randint(2, 30))
        ]

    def landing_file(self, kind: str, sync_id: int, repo: str) -> tuple:
        valid_lines = (
            json.dumps({"payload": self.record(kind, repo)})
            for _ in range(self.pick(range(9)))
        )
        lines = (
            self.mostly(self.mostly(line, EDGE_CASE_LINES, 0.15), BAD_LINES, 0.06)
            for line in valid_lines
        )
        landed_at = parse_utc("2025-07-05") + self.pick(TIME_OFFSETS)
        return (
            sync_id,
            kind,
            repo,
            "2025-07-01",
            landed_at,
            self.pick(["\n", "\r\n"]).join(lines),
        )

    def replies(self, kind: str, sync_id: int, fetched_at: datetime) -> list[tuple]:
        def generate_page_item():
            pr_marker = self.mostly(
                {}, [{"pull_request": None}, {"pull_request": {}}], 0.3
            )
            return self.mostly(
                self.record(kind, "big/repo") | pr_marker,
                [None, 7, '{"id":1}', [{"id": 1}]],
            )

        responses = []
        for page_no in self.pick([[1], [1], [1, 2], [1, 3], [2, 1500], []]):
            ok_response = (
                200,
                json.dumps(
                    [
                        generate_page_item()
                        for _ in range(self.mostly(self.pick(range(8)), [100], 0.04))
                    ]
                ),
            )
            attempts = self.mostly(
                [], [[self.pick(BAD_RESPONSES)], [ok_response]], 0.3
            ) + [self.mostly(ok_response, BAD_RESPONSES)]
            responses += [
                (
                    sync_id,
                    page_no,
                    attempt,
                    fetched_at + timedelta(minutes=attempt - 1),
                    *response,
                )
                for attempt, response in enumerate(attempts, 1)
            ]
        return responses
