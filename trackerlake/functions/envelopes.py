"""Column expressions for landing file lines and keys. Each line wraps one record as ``{"payload": record}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackerlake.functions.json_values import (
    parse_json_strict,
    quote_numbers,
    unseal_numbers,
)
from trackerlake.schemas import ENVELOPE_JSON_SCHEMA


def wrap_payload(payload: Column | str) -> Column:
    """Wrap a JSON payload in a single-line envelope. Raw line breaks in JSON are whitespace, so are safe to replace."""
    single_line = F.regexp_replace(payload, r"[\r\n]", " ")
    return F.concat(
        F.lit('{"payload": '), F.coalesce(single_line, F.lit("null")), F.lit("}")
    )


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces, tabs and carriage returns."""
    return ~line.rlike(r"[^ \t\r]")


def parse_envelope_payload(line: Column) -> Column:
    """Parse a line's payload as a VARIANT. Return SQL null unless the line is a single object with a payload key."""
    return parse_json_strict(line, ENVELOPE_JSON_SCHEMA)["payload"]


def line_payload(line: Column) -> Column:
    """Extract a line's payload as JSON text, preserving numeric literals. Return null for blank or malformed lines.

    The fast path uses a regex for the common case of an envelope containing only the payload. Other
    lines fall back to a full parse, and their payload is re-serialised.
    """
    extracted = F.regexp_extract(line, r'(?s)\A\{"payload": ?(.*)\}\r?\z', 1)
    reserialised = unseal_numbers(
        parse_envelope_payload(quote_numbers(line, sealed=True))
    )
    return F.when(parse_json_strict(extracted).isNotNull(), extracted).otherwise(
        reserialised
    )


def flat_landing_key(kind: Column) -> Column:
    """Build the landing key ``owner_name/kind/tag.jsonl`` from a row's ``repo`` and ``tag``.

    Keys can collide: the repos ``a_b/c`` and ``a/b_c`` map to the same key.
    """
    return F.format_string("%s/%s/%s.jsonl", F.translate("repo", "/", "_"), kind, "tag")
