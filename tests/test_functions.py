"""Test field parsing, date arithmetic, mentions and envelopes. The malformed JSON here is synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import FORMAT_SENSITIVE_NUMBERS, NON_OBJECT_PAYLOADS
from tests.tables import (
    assert_same_rows,
    parse_utc,
    create_df,
    issue,
    collect_sorted_rows,
)
from trackerlake.functions import envelopes, times
from trackerlake.functions.fields import Field, integer_field, list_field, time_field
from trackerlake.functions.json_values import (
    JsonTextReader,
    has_key,
    json_type,
    parse_json_strict,
)
from trackerlake.functions.mentions import CLOSING_KEYWORDS, mentioned_numbers
from trackerlake.operators.curate import ISSUE_FIELDS, PR_FIELDS, with_fields
from trackerlake.sources.inputs import read_input


def assert_expression_results(spark, expression, cases: dict, input_type="string"):
    """Assert that ``expression`` maps each key of ``cases`` to its value."""
    input_df = create_df(
        spark, f"place int, value {input_type}", list(enumerate(cases))
    )
    actual = [
        value
        for _, value in collect_sorted_rows(
            input_df.select("place", expression(F.col("value")))
        )
    ]
    assert dict(zip(cases, actual)) == cases


def make_field_reader(field: Field):
    """Return a function that wraps a JSON value in an object under the key ``v`` and parses ``field`` from it."""
    reader = JsonTextReader(
        [field.path], checked_later=[field.path] if field.checks_spelling else []
    )
    return lambda value: field.convert(
        reader.from_text(F.format_string('{"v":%s}', value))[field.path]
    )


def test_text_field_preserves_scalar_formatting(spark):
    cases = {
        '"a\\u00e9\\n"': "aé\n",
        '" padded "': " padded ",
        '"{\\"a\\":1}"': '{"a":1}',
        '"[wip]"': "[wip]",
        '"1.0E7"': "1.0E7",
        "12345678.5": "12345678.5",
        "0.0001": "0.0001",
        "100000000000000000000": "100000000000000000000",
        **{number: number for number in FORMAT_SENSITIVE_NUMBERS},
        '[12.50], "w": "x\\": 1.50,", "x": -0': None,
        '"x\\": 1.50,", "w": [-0, 1.50]': 'x": 1.50,',
        "true": "true",
        **dict.fromkeys(
            [
                "null",
                '{"a":1}',
                "{}",
                '["a"]',
                "[]",
                "NaN",
                "01.5",
                "1.5.5",
                "1.",
                "-.5",
            ]
        ),
    }
    assert_expression_results(spark, make_field_reader(Field("v")), cases)


def test_nested_field_requires_parent_object(spark):
    cases = {
        '{"login":"a"}': "a",
        **dict.fromkeys(
            ['"a"', '""', '[{"login":"a"}]', '{"Login":"a"}', '{"login":{}}']
        ),
    }
    assert_expression_results(spark, make_field_reader(Field("v.login")), cases)


def test_integer_field_requires_64_bit_value_without_whitespace(spark):
    cases = {
        **{"12": 12, '"12"': 12, '"+012"': 12, "-9223372036854775808": -(2**63)},
        **dict.fromkeys(
            [
                '"12.5"',
                "12.5",
                "9223372036854775808",
                '" 1"',
                '"1\\n"',
                '"١"',
                '""',
                "true",
                "[1]",
            ]
        ),
    }
    assert_expression_results(spark, make_field_reader(integer_field("v")), cases)


@pytest.mark.parametrize("allow_offset", [False, True])
def test_time_field_parses_only_valid_timestamps(spark, allow_offset):
    invalid_timestamps = [
        *(
            "2025-03-01T10:00:00",
            "2025-02-30T10:00:00Z",
            "2025-03-01T10:00:00Z later",
            "2025-03-01 10:00:00Z",
        ),
        *(
            "2025-03-01T23:59:60Z",
            "2025-03-01T10:00:00.Z",
            "2025-03-01T10:00:00.1234567890Z",
            "2025-03-01",
            "null",
        ),
    ]
    cases = {
        "2025-03-01T10:00:00Z": parse_utc("2025-03-01 10:00"),
        "2025-03-01T10:00:00.5Z": parse_utc("2025-03-01 10:00:00.500"),
        "2025-03-01T10:00:00.123456999Z": parse_utc("2025-03-01 10:00:00.123456"),
        "2025-03-01T10:00:00+02:00": (
            parse_utc("2025-03-01 08:00") if allow_offset else None
        ),
        **dict.fromkeys(invalid_timestamps),
    }
    assert_expression_results(
        spark,
        make_field_reader(time_field("v", allow_offset)),
        {json.dumps(text): timestamp for text, timestamp in cases.items()},
    )


def test_list_field_preserves_order_and_duplicates_and_skips_unnamed_items(spark):
    cases = {
        '[{"name":"b"},{"name":"a"},{"name":"b"}]': ("b", "a", "b"),
        '[{"name":"x"},{"id":1},"y",null,{"name":{"a":1}},{"name":5}]': ("x", "5"),
        **dict.fromkeys(["[]", "null", '"bug"', '{"name":"bug"}'], ()),
    }
    assert_expression_results(spark, make_field_reader(list_field("v[].name")), cases)


def test_reader_requires_exactly_one_json_object(spark):
    invalid_payloads = [
        '{"id":1}]',
        '{"id":1}]}',
        '{"id":1},{"_seal":0}]}',
        '{"id":1,}',
        '{"id":1,"a":"\\x"}',
        '[{"id":1}]',
    ]
    cases = {
        ' {"id":1}\r\n': True,
        "{}": True,
        **dict.fromkeys([*NON_OBJECT_PAYLOADS, *invalid_payloads], False),
    }
    assert_expression_results(
        spark, lambda text: JsonTextReader(["id"]).from_text(text).isNotNull(), cases
    )


def test_reader_matches_standard_library_on_fuzzed_json(spark):
    valid_json = json.dumps(
        issue(
            7,
            labels=["bug", "[é]"],
            title='a "b"\n',
            user={"login": "x"},
            extra=[1, {"id": None}],
        )
    )
    rng = random.Random(6)

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json) + 1)
        patch = "".join(
            rng.choices(
                [*"{}[]\",:\\ \t\n\x00'/x7", "null", '"k":', "{}"], k=rng.randrange(3)
            )
        )
        return (
            valid_json[:start]
            + patch
            + valid_json[start + rng.choice([0, 0, 1, 1, 2, 9, 30]) :]
        )

    def get_string(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, str) else None

    def parse_with_stdlib(payload: str):
        try:
            record = json.loads(payload, parse_int=str)
        except ValueError:
            return None
        labels = record["labels"] if isinstance(record.get("labels"), list) else []
        names = (get_string(label, "name") for label in labels)
        return (
            get_string(record, "id"),
            get_string(record, "title"),
            get_string(record.get("user"), "login"),
            *names,
        )

    def parse_with_spark(payload):
        parsed = JsonTextReader(
            ["id", "title", "user.login", "labels[].name"]
        ).from_text(payload)
        scalars = F.array(parsed["id"], parsed["title"], parsed["user.login"])
        return F.when(
            parsed.isNotNull(),
            F.concat(scalars, F.coalesce(parsed["labels[].name"], F.array())),
        )

    assert_expression_results(
        spark,
        parse_with_spark,
        {
            payload: parse_with_stdlib(payload)
            for payload in (mutate_json() for _ in range(20_000))
        },
    )


@pytest.mark.parametrize(
    "table, fields", [("raw_issues", ISSUE_FIELDS), ("raw_prs", PR_FIELDS)]
)
def test_text_and_variant_inputs_produce_same_fields(spark, awkward_dir, table, fields):
    raw_df = read_input(spark, awkward_dir, table)
    from_variant_df = with_fields(
        raw_df.withColumn("record", parse_json_strict("payload")), fields
    )
    assert_same_rows(from_variant_df.drop("record"), with_fields(raw_df, fields))


def test_has_key_is_true_for_null_value(spark):
    cases = {
        '{"k":null}': True,
        '{"k":{}}': True,
        '{"a":{"k":1}}': False,
        '["k"]': False,
        "cut": False,
    }
    assert_expression_results(
        spark, lambda text: has_key(parse_json_strict(text), "k"), cases
    )


def test_json_types(spark):
    cases = {
        "{}": "object",
        "[1]": "array",
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "false": "boolean",
    }
    assert_expression_results(
        spark,
        lambda text: json_type(parse_json_strict(text)),
        {**cases, "1" * 50: "number", "null": "null"},
    )


def test_day_and_week_truncation_uses_utc(spark):
    cases = {
        parse_utc("2025-03-09 23:59:59.999999"): (date(2025, 3, 9), date(2025, 3, 3)),
        parse_utc("2025-03-10"): (date(2025, 3, 10), date(2025, 3, 10)),
        parse_utc("1969-12-31 23:59:59.5"): (date(1969, 12, 31), date(1969, 12, 29)),
    }
    assert_expression_results(
        spark,
        lambda timestamp: F.array(times.utc_day(timestamp), times.utc_week(timestamp)),
        cases,
        "timestamp",
    )


def test_durations_truncate_toward_zero_across_dst_transition(spark):
    start = times.midnight(date(2025, 3, 9))
    cases = {
        parse_utc("2025-03-08 22:30"): (-1, 0),
        parse_utc("2025-03-09 23:59"): (23, 0),
        parse_utc("2025-03-10 12:30"): (36, 1),
    }
    assert_expression_results(
        spark,
        lambda end: F.array(
            times.whole_hours(start, end), times.whole_days(start, end)
        ),
        cases,
        "timestamp",
    )


def test_mentions_require_ascii_word_boundaries(spark):
    cases = {
        "#3, (#1) #003 é#2é": (3, 1, 2),
        "a#1 #2a _#3 #4_ #" + "1" * 19: (),
        "x" * 100_000 + " #9": (9,),
        None: (),
    }
    assert_expression_results(spark, mentioned_numbers, cases)


def test_closing_mentions_require_keyword_and_single_space(spark):
    cases = {
        "FIXED #2, resolves #1": (2, 1),
        "prefixes #3 fix  #4 fix\n#5 See #6 cloſe #7": (),
    }
    assert_expression_results(
        spark, lambda body: mentioned_numbers(body, CLOSING_KEYWORDS), cases
    )


def test_payload_round_trips_through_single_line_envelope(spark):
    payloads = ['{"b":1,"a":[null,"x\\ny"]}', '"{\\"id\\":1}"', "[1]", "7", "null"]
    cases = {
        **{payload: payload for payload in payloads},
        '{\r\n "a": 1\n}': '{   "a": 1 }',
        None: "null",
    }
    assert_expression_results(
        spark,
        lambda payload: envelopes.line_payload(
            F.split(envelopes.wrap_payload(payload), "\n")[0]
        ),
        cases,
    )


def test_payload_preserves_number_formatting_in_any_envelope(spark):
    record = f'{{"a":[{",".join(FORMAT_SENSITIVE_NUMBERS)},7,-12],"b":"{"x:1.50, " * 50_000}"}}'
    envelope_templates = [
        '{"payload": %s}',
        '{"payload":%s}\r',
        ' { "x": 0.10, "payload" : %s }',
        '{"payload":%s,"x":{}}',
    ]
    cases = {
        **{template % record: record for template in envelope_templates},
        '{"payload": 1.50}x': None,
        "": None,
    }
    assert_expression_results(spark, envelopes.line_payload, cases)
