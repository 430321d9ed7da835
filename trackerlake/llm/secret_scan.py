"""Detect credentials in text using known patterns and randomness tests on long tokens.

A generated key is drawn uniformly from the alphabet of its encoding, unlike words, paths and
identifiers. Every long token is therefore run through several tests of that null hypothesis. Tokens
for which it is rejected are treated as benign, and the rest are reported as ``random``.

Rejections are decided by the Benjamini-Hochberg procedure over the distinct tokens of the whole corpus,
so at most about ``false_discovery_rate`` of the tokens treated as benign are actually random. The tests
gain power with length, so the procedure is stratified by encoding and power-of-two length bucket.
Otherwise the very small p-values of long tokens would relax the threshold for short ones.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import partial
from itertools import accumulate, pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerlake.llm.tables import map_texts
from trackerlake.scratch import materialize

MIN_TOKEN_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01

# Secret kind -> (pattern, minimum length of its last group, or of the whole match if it has no groups).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 24),
}
KINDS = (*PATTERNS, "random")

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
}
_FROM_URL_SAFE = str.maketrans("-_", "+/")
_RANKS = {
    name: {char: rank for rank, char in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}
# P-values are rounded up to a log grid with this many steps per power of ten, so they fit in a bounded histogram.
_GRID_STEPS, _SMALLEST_P = 50, 1e-20
_SPAN_FIELDS = "start: int, kind_number: int, end: int"
_TOKEN_FIELDS = f"{_SPAN_FIELDS}, stratum: string, hash: bigint, p: double"
_FINDINGS_SCHEMA = f"struct<known: array<struct<{_SPAN_FIELDS}>>, tokens: array<struct<{_TOKEN_FIELDS}>>>"


def scan_secrets(
    docs: DataFrame,
    min_length: int = MIN_TOKEN_LENGTH,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and secret ``spans``, each with a ``kind`` and code point offsets ``[start, end)``.

    A known secret spans the full pattern match, so an assignment covers both the name and the value.
    Spans are sorted by start, then in ``KINDS`` order. Spans of different kinds may overlap, but a
    token contained in a known secret is not tested. Null or empty text has no spans. Duplicate rows
    and null ids are preserved, and a repeated token counts once for false discovery rate control.
    Secret values are never copied to the result or to scratch storage. Long texts are scanned in
    full, other columns are ignored, and empty input returns no rows.
    """
    findings = map_texts(
        partial(map, partial(_scan_text, min_length)), text_column, _FINDINGS_SCHEMA
    )
    scanned = materialize(
        docs.select(F.col(id_column).alias("id"), findings.alias("found")).select(
            "id", "found.*"
        )
    )
    thresholds = compute_fdr_thresholds(
        scanned.select(F.inline("tokens")), false_discovery_rate
    )
    threshold_map = F.create_map(
        *(F.lit(value) for entry in thresholds.items() for value in entry)
    ).cast("map<string, double>")
    random_tokens = F.filter(
        "tokens",
        lambda token: token["p"]
        > F.zeroifnull(F.try_element_at(threshold_map, token["stratum"])),
    )
    random_spans = F.transform(
        random_tokens, lambda token: token.dropFields("stratum", "hash", "p")
    )
    spans = F.transform(
        F.sort_array(F.concat("known", random_spans)),
        lambda span: F.struct(
            F.get(F.lit(list(KINDS)), span["kind_number"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return scanned.select(F.col("id").alias(id_column), spans.alias("spans"))


def format_spans(spans: Column) -> Column:
    """Format spans as a single string, such as ``assign:9:21,hex:30:62``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def compute_fdr_thresholds(
    tokens: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Return the largest ``p`` that Benjamini-Hochberg rejects per ``stratum``, deduplicating tokens by ``hash``.

    Window partitions stay small, with one row per grid step, and there are at most 32 strata per encoding.
    """
    histogram = tokens.groupBy("stratum", "p").agg(
        F.count_distinct("hash").alias("tokens")
    )
    stratum_window = Window.partitionBy("stratum")
    cdf = F.sum("tokens").over(stratum_window.orderBy("p")) / F.sum("tokens").over(
        stratum_window
    )
    rejected = histogram.withColumn("share", cdf).filter(
        F.col("p") <= false_discovery_rate * F.col("share")
    )
    return dict(rejected.groupBy("stratum").agg(F.max("p")).collect())


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that contains every character of the token.

    Letter-only tokens are treated as base62, since ordinary words would trivially fit a narrower alphabet.
    """
    characters = set(token.translate(_FROM_URL_SAFE))
    return (
        "base62"
        if token.isalpha()
        else next(name for name, ranks in _RANKS.items() if characters <= ranks.keys())
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Test whether the characters are i.i.d. uniform over the encoding, combining p-values with Simes' method."""
    ranks = [_RANKS[encoding][char] for char in token.translate(_FROM_URL_SAFE)]
    alphabet_size = len(_RANKS[encoding])
    class_ends = list(accumulate(map(len, ENCODINGS[encoding])))
    classes = [bisect_right(class_ends, rank) for rank in ranks]
    class_probs = [
        len(characters) / alphabet_size for characters in ENCODINGS[encoding]
    ]
    p_values = sorted(
        [
            _chi_squared_test(ranks, [1 / alphabet_size] * alphabet_size),
            _chi_squared_test(classes, class_probs),
            _runs_test(classes, class_probs),
            _serial_correlation_test(ranks),
        ]
    )
    return min(p * len(p_values) / i for i, p in enumerate(p_values, 1))


def _scan_text(min_length: int, text: str) -> tuple[list, list]:
    """Return the spans matching known patterns, and the remaining long tokens with their randomness test results."""
    known_spans = []
    for kind_number, (pattern, min_match_length) in enumerate(PATTERNS.values()):
        matches = (
            match
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_match_length
        )
        known_spans += [(match.start(), kind_number, match.end()) for match in matches]
    known_spans.sort()
    running_max_end = [0, *accumulate((end for _, _, end in known_spans), max)]

    tokens = []
    for match in re.finditer(
        rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}", text
    ):
        if (
            match.end(1)
            > running_max_end[bisect_right(known_spans, (match.start(), len(KINDS)))]
        ):
            token = match[1]
            encoding = infer_encoding(match[1])
            grid_step = math.ceil(
                _GRID_STEPS
                * math.log10(max(randomness_p_value(token, encoding), _SMALLEST_P))
            )
            stratum = f"{encoding}/{len(token).bit_length()}"
            result = (
                stratum,
                xxhash.xxh64_intdigest(token.encode()) >> 1,
                10 ** (grid_step / _GRID_STEPS),
            )
            tokens.append((match.start(), KINDS.index("random"), match.end(), *result))
    return known_spans, tokens


def _chi_squared_test(values: list[int], expected_probs: list[float]) -> float:
    """Return the chi-squared goodness-of-fit p-value, using the Wilson-Hilferty approximation."""
    length, dof = len(values), len(expected_probs) - 1
    statistic = (
        sum(
            count**2 / expected_probs[value] for value, count in Counter(values).items()
        )
        / length
        - length
    )
    variance = 2 / (9 * dof)
    return _upper_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def _runs_test(classes: list[int], class_probs: list[float]) -> float:
    """Return the two-sided p-value for the number of transitions between digits, uppercase and lowercase."""
    num_pairs = len(classes) - 1
    p_two_same, p_three_same = (
        sum(prob**run_length for prob in class_probs) for run_length in (2, 3)
    )
    variance = num_pairs * p_two_same * (1 - p_two_same) + 2 * (num_pairs - 1) * (
        p_three_same - p_two_same**2
    )
    excess_transitions = sum(
        left != right for left, right in pairwise(classes)
    ) - num_pairs * (1 - p_two_same)
    return (
        2 * _upper_tail(abs(excess_transitions) / math.sqrt(variance))
        if num_pairs
        else 1.0
    )


def _serial_correlation_test(ranks: list[int]) -> float:
    """Return the two-sided p-value for lag-1 autocorrelation, which detects sequences like "abcdef012345"."""
    length, mean = len(ranks), sum(ranks) / len(ranks)
    deviations = [rank - mean for rank in ranks]
    sum_squares = sum(deviation**2 for deviation in deviations)
    correlation = (
        sum(left * right for left, right in pairwise(deviations)) / sum_squares
        if sum_squares
        else 1.0
    )
    return 2 * _upper_tail(abs(correlation + 1 / length) * math.sqrt(length + 2))


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
