"""Test secret detection by known patterns and randomness tests. All credentials here are fake."""

import hashlib
import random

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.tables import collect_sorted_rows
from trackerlake.llm import queries
from trackerlake.llm.secret_scan import (
    ENCODINGS,
    compute_fdr_thresholds,
    infer_encoding,
    randomness_p_value,
    scan_secrets,
)

HEX = "3fa91c07e2b64d58a0c7f1e9"
NON_SECRET_TOKENS = [
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/share/applications/defaults",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnop0123456789",
    "a1b2c3d4e5f6g7h8i9j0k1l2",
    "31415926535897932384626",
    "A" * 40,
]


def generate_random_key(seed: int, encoding: str, length: int) -> str:
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def test_reports_known_pattern_matches_and_digest(spark, tmp_path):
    cases = {
        f'𝒵 Token = "{HEX}"': "assign:2:35,hex:11:35",
        "API_KEY:abcdef apikey='abcde' paſſword=abcdef": "assign:0:14",
        "secret=token=abcdef": "assign:0:19",
        "secret=token :abcdef": "",
        f"passwd=AKIA{'Q' * 16} AKIA{'Q' * 15}": "assign:0:27,access:7:27",
        f"{HEX[1:]}. .{HEX}.": "hex:26:50",
        "": "",
        None: "",
    }
    create_documents_df(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, expected_spans in zip(
        collect_sorted_rows(queries.secret_findings(spark, str(tmp_path))),
        cases.values(),
        strict=True,
    ):
        assert row[1:5] == (
            *map(expected_spans.count, ("assign", "access", "hex")),
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row[5].split(",") if not span.startswith("random")
            )
            == expected_spans
        )


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    value = generate_random_key(1, "base62", 40)
    text = f'password = \'abcde\' é my_token: abcdef, "Secret" : "{value}"'
    (spans,) = (
        scan_secrets(create_documents_df(spark, [(1, text)])).select("spans").first()
    )
    actual = [(kind, text[start:end]) for kind, start, end in spans]
    assert actual == [("assign", "token: abcdef"), ("assign", f'Secret" : "{value}')]


def test_flags_random_keys_but_not_ordinary_tokens(spark):
    keys = [generate_random_key(seed, "base64", 40) + "==" for seed in range(200)]
    filler = generate_text(1, 100_000)
    text_with_keys = " ".join([filler, *keys])
    texts = [
        (None, text_with_keys),
        (None, text_with_keys),
        (2, " ".join(NON_SECRET_TOKENS)),
        *EDGE_CASE_ROWS,
    ]
    results = scan_secrets(create_documents_df(spark, texts)).collect()
    assert len(results) == len(texts)
    first, duplicate = (row for row in results if row.spans)
    assert first == duplicate and len(first.spans) >= 0.97 * len(keys)
    assert all(
        kind == "random" and text_with_keys[start:end] in keys
        for kind, start, end in first.spans
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_keys_rarely_fail_randomness_tests(encoding, length):
    keys = [generate_random_key(seed, encoding, length) for seed in range(1000)]
    assert (
        sum(randomness_p_value(token, infer_encoding(token)) <= 0.01 for token in keys)
        <= 30
    )


def test_infers_encoding_with_smallest_alphabet():
    assert [
        infer_encoding(generate_random_key(1, encoding, 300)) for encoding in ENCODINGS
    ] == list(ENCODINGS)
    assert [infer_encoding(token) for token in ("deadbeef", "url-safe_1")] == [
        "base62",
        "base64",
    ]


def test_fdr_thresholds_match_benjamini_hochberg_on_distinct_tokens(spark):
    rng = random.Random(2)
    strata = {"sharp": 9, "blunt": 2, "random": 0.01}
    p_values = {
        name: sorted(round(rng.random() ** power, 3) for _ in range(300))
        for name, power in strata.items()
    }
    tokens = [
        (name, token_hash, p)
        for name, stratum_p_values in p_values.items()
        for token_hash, p in enumerate(stratum_p_values)
    ]
    tokens_df = spark.createDataFrame(
        tokens + tokens[:1] * 500, "stratum string, hash bigint, p double"
    )
    rejected = {
        name: [p for rank, p in enumerate(stratum_p_values, 1) if p <= 0.1 * rank / 300]
        for name, stratum_p_values in p_values.items()
    }
    assert compute_fdr_thresholds(tokens_df, 0.1) == {
        "sharp": max(rejected["sharp"]),
        "blunt": max(rejected["blunt"]),
    }
