"""Test URL filtering by site rules and weighted vocabulary, using synthetic URLs."""

import random
import re

from tests.llm.corpora import create_documents_df
from tests.tables import collect_sorted_rows
from trackerlake.llm.queries import SITE_RULES
from trackerlake.llm.url_filter import SiteRule, Vocabulary, classify_urls

PAGES_SCHEMA = "page_id bigint, url string"


def get_url_verdicts(spark, urls, *columns, **options) -> dict:
    verdicts_df = classify_urls(
        create_documents_df(spark, list(enumerate(urls)), PAGES_SCHEMA), **options
    )
    return dict(
        zip(
            urls,
            (
                row[1:]
                for row in collect_sorted_rows(verdicts_df.select("page_id", *columns))
            ),
            strict=True,
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/Casino?x#y": (
            "www.example.net",
            "/en/Casino",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net?to=/b": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "x://É.example.com/de/a\nb://c": (
            "É.example.com",
            "/de/a\nb://c",
            "example.com/de/",
            "block",
        ),
        "https://casino.org/fr": ("casino.org", "/fr", None, "block"),
        "example.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        get_url_verdicts(
            spark, cases, "host", "path", "rule", "verdict", rules=SITE_RULES
        )
        == cases
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms_with_sufficient_weight(spark):
    cases = {
        "http://a.test/casino24": "block",
        "http://a.test/%43asino": "block",
        "http://a.test/" + "long/" * 200_000 + "casino": "block",
        "http://essex.test/specialist/alphabets": "allow",
        "http://a.test/pills/pills/pills": "allow",
        "http://a.test/free-cheap": "allow",
        "http://cheap-pills.test/": "block",
    }
    assert get_url_verdicts(spark, cases, "verdict") == {
        url: (verdict,) for url, verdict in cases.items()
    }


def test_automaton_matches_per_term_regex_search(spark):
    vocabulary = Vocabulary(
        strict=["aba", "b-a"], soft={"a": 0.5, "ab": 1.0, "ba": 2.0, "a-b": 4.0}
    )
    rng = random.Random(1)
    urls = sorted({"".join(rng.choices("aabb-1é", k=12)) for _ in range(400)})

    def compute_expected(url):
        hits = {
            term: len(re.findall(f"(?<![abé])(?={term}(?![abé]))", url))
            for term in [*vocabulary.strict, *soft_weights]
        }
        matched_terms = [
            tuple(sorted(term for term in terms if hits[term]))
            for terms in (vocabulary.strict, soft_weights)
        ]
        return (
            *matched_terms,
            sum(hits.values()),
            sum(soft_weights[term] for term in matched_terms[1]),
        )

    soft_weights = vocabulary.soft
    actual = get_url_verdicts(
        spark,
        urls,
        "strict_terms",
        "soft_terms",
        "term_hits",
        "soft_weight",
        vocabulary=vocabulary,
    )
    assert actual == {url: compute_expected(url) for url in urls}


def test_handles_tied_rules_duplicate_rows_and_empty_vocabulary(spark):
    pages_df = create_documents_df(
        spark, [(None, "http://a.test/casino")] * 2, PAGES_SCHEMA
    )
    rules = [SiteRule("allow", "a.test"), SiteRule("block", "a.test")]
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, rules, Vocabulary([], {})).select(
                "page_id", "verdict"
            )
        )
        == [(None, "allow")] * 2
    )
