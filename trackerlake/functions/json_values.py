"""Strict parsing of untrusted JSON, and JSON serialization. Malformed input yields null instead of raising.

Spark's JSON parsers stop after the first value and ignore trailing content. To reject such input,
the parsers here append a sentinel (a random number the input cannot predict) as a second array
element. The sentinel is parsed at that index only if the text is exactly one JSON value.
"""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp output formats.
SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
MICROSECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_NUMBER_MARKER = secrets.randbits(63)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Numbers that Spark would reformat: decimals, exponents, negative zero and integers over 38 digits.
_FORMAT_SENSITIVE_NUMBER_PATTERN = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-?[1-9]\d{38,}+|-0)(?=\s*+[,\]}])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches from the end of the previous match to the next such number, skipping strings and other tokens.
_NEXT_FORMAT_SENSITIVE_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_FORMAT_SENSITIVE_NUMBER_PATTERN})[\d.eE+-]++)*+)({_FORMAT_SENSITIVE_NUMBER_PATTERN})'
# Maps Spark type names to JSON types. Any other type is a number.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_json_strict(text: Column | str, data_type: str = "variant") -> Column:
    """Parse text as ``data_type``, returning null unless it is exactly one JSON value of that type.

    In a VARIANT, JSON null differs from SQL null, so it can be distinguished from a missing key.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_NUMBER_MARKER}]")))

    def unwrap(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "bigint") == _NUMBER_MARKER
        return F.when(has_sentinel, F.try_variant_get(pair, "$[0]", data_type))

    return _let(parsed, unwrap)


def quote_numbers(text: Column | str, sealed: bool = False) -> Column:
    """Quote the numbers in JSON text that parsing would reformat, such as ``12.50``.

    Malformed text stays malformed. ``sealed`` adds a marker prefix so ``unseal_numbers`` can restore them.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = F.regexp_replace(
        text,
        _NEXT_FORMAT_SENSITIVE_NUMBER_PATTERN,
        f'$1"{_NUMBER_MARKER if sealed else ""}$2"',
    )
    # Most inputs contain no such number, and this pre-check is much faster than the replacement.
    return F.when(
        text.rlike(rf"[:,\[]\s*+{_FORMAT_SENSITIVE_NUMBER_PATTERN}"), quoted
    ).otherwise(text)


def unseal_numbers(value: Column) -> Column:
    """Serialize a VARIANT to JSON, restoring numbers marked by ``quote_numbers`` to their original format."""

    def restore_numbers(text: Column) -> Column:
        return F.when(
            text.contains(str(_NUMBER_MARKER)),
            F.regexp_replace(text, f'"{_NUMBER_MARKER}([^"]+)"', "$1"),
        ).otherwise(text)

    return _let(F.to_json(value), restore_numbers)


@dataclass(frozen=True)
class JsonTextReader:
    """Extracts ``paths`` from a JSON object as strings, into a struct with one field named after each path.

    Strings, numbers and booleans keep their original text; anything else is null. Paths use dot
    notation, like ``user.login``, and ``labels[].name`` extracts from every array element. For
    paths in ``checked_later``, an object or array is returned as JSON text instead of null.

    The fast path reads all paths as strings in one pass. This is exact unless a value has an unexpected
    type, so only records with a possibly coerced value fall back to per-path extraction.
    """

    paths: Sequence[str]
    checked_later: Collection[str] = ()

    def from_text(self, text: Column | str) -> Column:
        """Extract the paths from JSON text, ignoring other keys. Null unless the text is exactly one object."""
        wrapped = F.concat(
            F.lit('{"pair":['), text, F.lit(f',{{"_seal":{_NUMBER_MARKER}}}]}}')
        )
        schema = f"pair array<struct<{_build_schema(self.paths)}, _seal bigint>>, fault string"

        def unwrap(parsed: Column) -> Column:
            record = F.get(parsed["pair"], 0)
            sentinel = F.get(parsed["pair"], 1)
            return F.when(
                parsed["fault"].isNull() & (sentinel["_seal"] == _NUMBER_MARKER),
                self._unless_in_doubt(record),
            )

        fast_path_result = _let(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap
        )
        return F.coalesce(
            fast_path_result,
            _let(parse_json_strict(quote_numbers(text)), self._path_by_path),
        )

    def from_variant(self, value: Column | str) -> Column:
        """Extract the paths from a VARIANT, ideally parsed after ``quote_numbers``. Null unless it is an object."""
        record = F.try_variant_get(value, "$", f"struct<{_build_schema(self.paths)}>")
        return F.coalesce(
            _let(record, self._unless_in_doubt), self._path_by_path(value)
        )

    def _unless_in_doubt(self, record: Column) -> Column:
        fields = {
            path: reduce(getitem, path.replace("[]", "").split("."), record)
            for path in self.paths
        }
        is_exact = record.isNotNull()
        for path, field in fields.items():
            if path not in self.checked_later:
                maybe_coerced = (
                    F.exists(field, _may_be_coerced_string)
                    if "[]" in path
                    else _may_be_coerced_string(field)
                )
                is_exact &= ~maybe_coerced.eqNullSafe(True)
        return F.when(
            is_exact, F.struct(*(field.alias(path) for path, field in fields.items()))
        )

    def _path_by_path(self, value: Column | str) -> Column:
        def extract_path(path: str) -> Column:
            array_path, array_separator, element_path = path.partition("[].")
            if array_separator:
                elements = F.try_variant_get(value, f"$.{array_path}", "array<variant>")
                return F.transform(
                    elements, lambda element: _extract_text(element, element_path)
                )
            if path in self.checked_later:
                return F.try_variant_get(value, f"$.{path}", "string")
            return _extract_text(value, path)

        return F.when(
            is_object(value),
            F.struct(*(extract_path(path).alias(path) for path in self.paths)),
        )


def is_object(value: Column | str) -> Column:
    """Return whether a VARIANT is an object. Never null."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def has_key(value: Column | str, key: str) -> Column:
    """Return whether a VARIANT is an object containing ``key``, even if its value is null. Never null."""
    return F.try_variant_get(value, f"$.{key}", "variant").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a VARIANT: object, array, string, number, boolean or null."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        F.try_element_at(
            type_names, F.substring_index(F.schema_of_variant(value), "<", 1)
        ),
        F.lit("number"),
    )


def to_json_text(value: Column, time_format: str = SECONDS_FORMAT) -> Column:
    """Serialize a struct to compact JSON, keeping null fields and formatting timestamps in UTC."""
    return F.to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": time_format,
        },
    )


def _extract_text(value: Column | str, path: str) -> Column:
    is_nested = F.schema_of_variant(
        F.try_variant_get(value, f"$.{path}", "variant")
    ).contains("<")
    return F.when(~is_nested, F.try_variant_get(value, f"$.{path}", "string"))


def _may_be_coerced_string(text: Column) -> Column:
    """Return whether Spark may have coerced this string from an object, an array or a reformatted number."""
    return text.rlike(r'(?s)\A(?:\{.*\}|\[.*\]|-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z')


def _build_schema(paths: Sequence[str]) -> str:
    """Build the DDL field list for a struct with a string leaf at every path."""
    fields = []
    for key, group in groupby(
        sorted(path.partition(".") for path in paths), key=lambda parts: parts[0]
    ):
        subpaths = [rest for _, _, rest in group if rest]
        data_type = f"struct<{_build_schema(subpaths)}>" if subpaths else "string"
        fields.append(
            f"`{key[:-2]}` array<{data_type}>"
            if key.endswith("[]")
            else f"`{key}` {data_type}"
        )
    return ", ".join(fields)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]
