"""Extraction of mentions such as ``#12``, which reference another issue or pull request in the same repo."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that determine a mention's relationship type. Matching is ASCII case-insensitive.
CLOSING_KEYWORDS = (
    "close",
    "closes",
    "closed",
    "fix",
    "fixes",
    "fixed",
    "resolve",
    "resolves",
    "resolved",
)
DUPLICATE_OF_KEYWORDS = ("duplicate of",)
BLOCKED_BY_KEYWORDS = ("blocked by",)


def mentioned_numbers(body: Column, after: Sequence[str] = ()) -> Column:
    """Extract the distinct numbers mentioned in ``body``, in order of appearance. Never null.

    A mention is ``#`` followed by 1 to 18 digits, not adjacent to an ASCII letter, digit or ``_``. If
    ``after`` is given, it must be immediately preceded by one of those phrases and a single space.
    """
    prefix_pattern = f"(?i:{'|'.join(map(re.escape, after))}) " if after else ""
    digits = F.regexp_extract_all(
        body, F.lit(rf"(?<!\w){prefix_pattern}#(\d{{1,18}})(?!\w)"), 1
    )
    return F.when(
        body.contains("#"), F.array_distinct(digits.cast("array<bigint>"))
    ).otherwise(F.array())
