"""Filter pages by URL, applying site rules first and then a weighted vocabulary.

A single Aho-Corasick automaton matches all terms in one pass over a URL, regardless of vocabulary size.
No shuffle is required.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.tables import map_texts

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "struct<strict_terms: array<string>, soft_terms: array<string>, term_hits: bigint, soft_weight: double>"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked by any ``strict`` term, or by at least ``min_soft_terms`` distinct ``soft`` terms
    with a total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


# Terms associated with adult, gambling, pharmacy and spam sites. Soft terms also have benign uses: two
# lowest-weight terms do not block a URL, but one combined with a highest-weight term does.
DEFAULT_VOCABULARY = Vocabulary(
    strict="camgirls casino casinos cialis hentai porn porno sportsbook viagra warez xxx".split(),
    soft={
        **dict.fromkeys(
            "adult bet bets betting escort gambling jackpot nude payday pills poker sex spam".split(),
            1.5,
        ),
        **dict.fromkeys(
            "ads cams crack dating keygen loans lottery pharmacy replica slots track".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus buy cash cheap click farm free girls hot live win x".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule``, ``verdict`` and matched terms.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``. ``rules`` should be a short
    list. The longest matching rule applies, with ties broken by list order. If no rule matches, the
    vocabulary determines the verdict.

    Terms are matched case-insensitively against the full percent-decoded URL. A match must have no
    adjacent letter, so "sex" does not match "essex". ``term_hits`` counts all occurrences, while
    ``strict_terms``, ``soft_terms`` and ``soft_weight`` use distinct terms.

    A null URL, or one without ``://``, has an empty host and path. Null and empty URLs are allowed.
    Duplicate rows and null ids are preserved. Long URLs are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    url = F.coalesce(url_column, F.lit(""))
    parsed = pages.select(
        F.col(id_column).alias("id"),
        F.translate(
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        map_texts(
            partial(_find_terms, _build_automaton(vocabulary)), url, _HITS_SCHEMA
        ).alias("hits"),
    )
    meets_min_terms = F.size("hits.soft_terms") >= vocabulary.min_soft_terms
    meets_min_weight = F.col("hits.soft_weight") >= vocabulary.min_soft_weight
    term_verdict = F.when(
        (F.size("hits.strict_terms") > 0) | (meets_min_terms & meets_min_weight),
        "block",
    ).otherwise("allow")
    matched_rule = _longest_matching_rule(F.col("host"), F.col("path"), rules)
    return parsed.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], term_verdict).alias("verdict"),
        "hits.*",
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in longest_first
    )
    return F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))


def _build_automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """Build an automaton mapping each term to ``(term, weight)``. The weight is None for strict terms."""
    automaton = ahocorasick.Automaton()
    for term, weight in {**vocabulary.soft, **dict.fromkeys(vocabulary.strict)}.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def _find_terms(automaton: ahocorasick.Automaton, urls: list[str]) -> Iterator[tuple]:
    for url in urls:
        padded = f" {unquote(url).lower()} "
        hits = [
            (term, weight)
            for end_index, (term, weight) in (
                automaton.iter(padded) if len(automaton) else ()
            )
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        ]
        soft_weights = {term: weight for term, weight in hits if weight is not None}
        yield sorted({term for term, weight in hits if weight is None}), sorted(
            soft_weights
        ), len(hits), sum(soft_weights.values())
