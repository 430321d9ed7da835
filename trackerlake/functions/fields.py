"""Typed field definitions for JSON records. Missing or malformed values are parsed as null."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only these formats are accepted. Spark's casts alone would also allow padding, partial dates and more.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_UTC_TIMESTAMP_PATTERN = _DATE_PATTERN + _TIME_PATTERN + "Z"
_ZONED_TIMESTAMP_PATTERN = _DATE_PATTERN + _TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d+"


@dataclass(frozen=True)
class Field:
    """A JSON ``path``, such as ``user.login``, and a ``convert`` function for its string value.

    ``checks_spelling`` means the conversion validates the format and so already rejects serialised
    objects and arrays, which lets the parser skip its own check for them.
    """

    path: str
    convert: Callable[[Column], Column] = lambda text: text
    checks_spelling: bool = False

    def then(self, transform: Callable[[Column], Column]) -> "Field":
        """Return a new field that applies ``transform`` after this field's conversion."""
        return replace(self, convert=lambda text: transform(self.convert(text)))


def integer_field(path: str) -> Field:
    """Define a 64-bit integer field, quoted or unquoted. Fractional and out-of-range values become null."""
    return Field(
        path,
        lambda text: _cast_if_matches(text, _INTEGER_PATTERN, "bigint"),
        checks_spelling=True,
    )


def time_field(path: str, allow_offset: bool = False) -> Field:
    """Define an ISO 8601 timestamp field ending in ``Z`` or, with ``allow_offset``, an offset like ``+02:00``."""
    pattern = _ZONED_TIMESTAMP_PATTERN if allow_offset else _UTC_TIMESTAMP_PATTERN
    return Field(
        path,
        lambda text: _cast_if_matches(text, pattern, "timestamp"),
        checks_spelling=True,
    )


def list_field(path: str) -> Field:
    """The texts at a path such as ``labels[].name``, in order, with repeats and without nulls. Never null."""
    return Field(path, lambda values: F.coalesce(F.array_compact(values), F.array()))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
