"""Tests for main-text extraction on synthetic pages held out from training."""

import html
import re

import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.tables import create_df, collect_sorted_rows
from trackerlake.llm import queries
from trackerlake.llm.html_blocks import Page
from trackerlake.llm.html_extraction import extract_main_text, train_extractor
from trackerlake.llm.page_layouts import generate_synthetic_pages

PAGES_SCHEMA = "page_id bigint, html string"
ONE, TWO, OTHER = (f"{generate_text(seed, 45)}." for seed in range(3))
BODY = f"<h1>The title</h1><p>{ONE}<p>Short.<h2>More</h2><p>{TWO}</p>"
ARTICLE = f"The title\n{ONE}\nShort.\nMore\n{TWO}"
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main><article>{BODY}</article><aside><p>{OTHER}</aside></main>",
    f"<div class=cookieBanner>{OTHER}</div><article>{BODY}<section id=comments><p>{OTHER * 9}</section></article>",
    f"<div id=nav>{LINKS}</div><div class=post>{BODY}</div><div class=comment><div class=text>{OTHER * 5}</div></div>",
    f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>&copy; 2025 Site. <a href=/>Terms</a></div>",
    f"<div><div>{BODY}</div><div><h3>3 replies</h3>{f'<div><b>ada</b><p>{OTHER}</div>' * 3}</div></div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<tr><td colspan=2>&copy; Site</table>",
    f"<body class=has-sidebar><form><div class='page with-sidebar'><article>{BODY}</article></div></form>",
    f"<article>{BODY.replace('<h2>', f'<div class=ad-slot>{OTHER}</div><h2>')}<form>Subscribe<input></form></article>",
    f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Posted in news</footer></article>",
    f"<main><article>{BODY}</article><section><h2>Readers say</h2><article><p>{OTHER}</article></section></main>",
    f"<article class='post category-social tag-cookies comments-open'>{BODY}</article><div hidden>{OTHER}</div>",
    f"<div>We use cookies. <a href=/p>More</a></div>{LINKS}<div><div>{BODY}</div></div><div><p>Imprint</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, pages) -> list[str]:
    result = extract_main_text(
        create_documents_df(spark, list(enumerate(pages)), PAGES_SCHEMA), model
    )
    return [text for _, text in collect_sorted_rows(result.select("page_id", "text"))]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p> a\n <b>b</b>c&amp;&#233;&nbsp;&lt;p&gt;<br>d <p><p>e",
            ["a bc&é <p> d", "e"],
        ),
        ("a<div>b<p>c</div>d</span></p>e<hr>f", ["a", "b", "c", "de", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a<svg><text>s</svg>b",
            ["ab"],
        ),
        (
            "<p>a<span style='display: none'>hidden</span><button>Buy</button><![if x]>b",
            ["ab"],
        ),
        ("<b><p>a</b>b</p>", ["ab"]),
    ],
)
def test_parses_html_into_leaf_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert dict(enumerate(extract_texts(spark, model, LAYOUTS))) == dict.fromkeys(
        range(len(LAYOUTS)), ARTICLE
    )


def test_accuracy_on_held_out_layouts(spark, model):
    pages = extract_main_text(generate_synthetic_pages(spark, count=300, seed=9), model)
    assert pages.filter("text = main_text").count() >= 0.85 * 300


def test_handles_edge_case_pages(spark, model):
    cases = {
        None: "",
        "": "",
        ONE: ONE,
        LINKS: "",
        f"<nav>{LINKS}</nav>": "",
        f"<article><p>{ONE}</p><a href='cut off": ONE,
        "<article>" + "<div>" * 20_000 + ONE: ONE,
        "<article>" + f"<p><b>{ONE}<br>" * 10_000: "\n".join([ONE] * 10_000),
    }
    assert extract_texts(spark, model, cases) == list(cases.values())
    duplicate_pages = create_documents_df(spark, [(None, LAYOUTS[0])] * 2, PAGES_SCHEMA)
    assert (
        collect_sorted_rows(
            extract_main_text(duplicate_pages, model).select("page_id", "text")
        )
        == [(None, ARTICLE)] * 2
    )
    assert_extra_columns_preserved(
        extract_main_text(duplicate_pages, model).drop("text"), duplicate_pages
    )


def test_training_labels_determine_extracted_text(spark):
    training_rows = [
        (f"<article><p>{ONE}</article><aside><p>{TWO}</aside>", TWO),
        (None, ""),
        (LAYOUTS[0], None),
    ] * 5
    sidebar_model = train_extractor(
        create_df(spark, "html string, main_text string", training_rows)
    )
    assert extract_texts(
        spark, sidebar_model, [f"<article><p>{TWO}</article><aside><p>{OTHER}</aside>"]
    ) == [OTHER]


def test_extracts_articles_from_sample_pages(spark, model, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")

    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, url, extract_article_text(markup))
        for page_id, url, markup in collect_sorted_rows(pages)
    ]
    assert collect_sorted_rows(extract_main_text(pages, model).drop("html")) == expected
    assert collect_sorted_rows(queries.main_texts(spark, sample_dir)) == [
        (*row, len(row[2])) for row in expected
    ]
