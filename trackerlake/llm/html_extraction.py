"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The model labels each block as article or boilerplate based on its ancestors, its text shape features and
the labels of adjacent blocks. Pages are parsed and decoded map-side, so no shuffle is needed.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.crf import ChainCrf, fit_crf
from trackerlake.llm.html_blocks import Page
from trackerlake.llm.page_layouts import generate_synthetic_pages
from trackerlake.llm.tables import bounded_sample, map_rows, map_texts, sanitize_text
from trackerlake.scratch import materialize, scratch_scope

# Training pages are split into sequences of this many blocks.
_BLOCKS_PER_SEQUENCE = 100
_SEQUENCES_SCHEMA = (
    "array<struct<features: array<array<string>>, tags: array<boolean>>>"
)


def extract_main_text(
    pages: DataFrame,
    model: ChainCrf,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Set ``text_column`` to each page's article text, selected by Viterbi decoding with ``model``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and
    joined with newlines. A ``<br>`` counts as whitespace. Malformed HTML is parsed on a best-effort basis.
    A null page, or one without an article, yields an empty string. Duplicate rows are preserved. Long pages
    are decoded in full, other columns pass through, and empty input returns no rows.
    """
    return pages.withColumn(
        text_column,
        map_texts(partial(_extract_main_texts, model), html_column, "string"),
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 2_000) -> ChainCrf:
    """Train the CRF on rows of ``html`` and ``main_text``, where ``main_text`` has one line per article block.

    Uses at most ``max_pages`` pages, and at most that many 100-block sequences from them. Rows with a null
    ``main_text`` are skipped as unlabelled. With no labelled rows, the model extracts nothing.
    """
    sample_df = bounded_sample(
        labelled_df.filter(F.col("main_text").isNotNull()), F.col("html"), max_pages
    )
    sequences = map_rows(
        _build_training_sequences,
        sanitize_text("html"),
        sanitize_text("main_text"),
        returns=_SEQUENCES_SCHEMA,
    )
    return fit_crf(
        sample_df.select(sequences.alias("sequences")).select(F.inline("sequences")),
        max_pages,
        ridge=0.5,
    )


def label_by_landmarks(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Return ``html`` with a ``main_text`` label, which is null without an unambiguous article or main element."""
    main_text = map_texts(partial(map, _extract_landmark_text), html_column, "string")
    return pages.select(F.col(html_column).alias("html"), main_text.alias("main_text"))


@scratch_scope()
def train_on_crawl(
    pages: DataFrame,
    max_pages: int = 500,
    id_column: str = "page_id",
    html_column: str = "html",
) -> ChainCrf:
    """Train without manual labels, using synthetic pages and up to ``max_pages`` pages labelled by their landmarks."""
    sample_df = bounded_sample(
        pages.select(id_column, html_column), F.col(id_column), max_pages
    )
    labelled_df = materialize(
        generate_synthetic_pages(pages.sparkSession).union(
            label_by_landmarks(sample_df, html_column)
        )
    )
    return train_extractor(labelled_df, max_pages=labelled_df.count())


def _extract_main_texts(model: ChainCrf, htmls: list[str]) -> Iterator[str]:
    pages = [Page(html) for html in htmls]
    features = pa.array(
        [block for page in pages for block in page.features()], pa.list_(pa.string())
    )
    labels = iter(
        model.decode(features, np.array([len(page.blocks) for page in pages]))
    )
    for page in pages:
        yield "\n".join(
            block.text
            for block in compress(page.blocks, islice(labels, len(page.blocks)))
        )


def _extract_landmark_text(html: str) -> str | None:
    page = Page(html)
    zones = [page.zone(block) for block in page.blocks]
    if "in_landmark" not in zones or "other_landmark" in zones:
        return None
    return "\n".join(
        block.text for block, zone in zip(page.blocks, zones) if zone == "in_landmark"
    )


def _build_training_sequences(html: str, main_text: str) -> list[tuple[list, list]]:
    """Label blocks by sequence alignment with the main text, so that an ad quoting the article is excluded."""
    page = Page(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    features = page.features()
    labels = [False] * len(page.blocks)
    for start, _, count in SequenceMatcher(
        None, [block.text for block in page.blocks], lines
    ).get_matching_blocks():
        labels[start : start + count] = [True] * count
    offsets = range(0, len(labels), _BLOCKS_PER_SEQUENCE)
    return [
        (features[i : i + _BLOCKS_PER_SEQUENCE], labels[i : i + _BLOCKS_PER_SEQUENCE])
        for i in offsets
    ]
