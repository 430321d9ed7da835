"""Reference implementations of the queries in straightforward DuckDB SQL.

``sql/<query>.sql`` uses calendar joins and self-joins wherever they express the logic most clearly.
It shares no logic with the Spark code, and the tests compare the results of the two. The input
tables must be registered as views with the same names. For estimates and predictions, which SQL
cannot reproduce, ``sql/truths`` holds the ground truth queries used to validate them.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"
# Shared definitions prepended to every statement.
_RECORDS_SQL_PATH = _SQL_DIR / "records.sql"


def load_statements() -> dict[str, str]:
    """Return the rendered SQL statement for each query that has one, keyed by query name."""
    scripts = {script.name: script for script in _SQL_DIR.iterdir() if script.is_file()}
    return {
        name.removesuffix(".sql"): _render_script(scripts[name])
        for name in sorted(scripts)
        if name != _RECORDS_SQL_PATH.name
    }


def load_ground_truth_sql(name: str) -> str:
    """Load and render ``sql/truths/<name>.sql``."""
    return _render_script(_SQL_DIR / "truths" / f"{name}.sql")


def with_shared_definitions(select_sql: str) -> str:
    """Prepend the shared definitions to ``select_sql``, inlining each ``(<query>.sql)`` reference as a subquery."""
    expanded_sql = re.sub(
        r"\((\w+\.sql)\)",
        lambda match: f"(\n{(_SQL_DIR / match[1]).read_text('utf-8')})",
        select_sql,
    )
    return f"{_RECORDS_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{expanded_sql})"


def _render_script(script: Traversable) -> str:
    return with_shared_definitions(script.read_text("utf-8"))
