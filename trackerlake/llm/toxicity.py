"""Detect toxic spans with a word-level conditional random field (CRF) and use them to score documents.

``train_toxicity_model`` trains on texts with labelled spans. When only document-level labels are available,
``train_from_document_labels`` first derives span labels from the words that distinguish toxic documents.
A score depends only on the text, and scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.numbers import indicator
from trackerlake.llm.crf import ChainCrf, fit_crf, minimize
from trackerlake.llm.tables import (
    bounded_sample,
    split_into_chunks,
    map_texts,
    sanitize_text,
)
from trackerlake.llm.words import TokenizedTexts
from trackerlake.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Word prefixes of these lengths are used as features, so unseen forms of a known word are recognised.
_STEM_LENGTHS = (4, 5, 7)
# Training texts are split into sequences of this many words.
_WORDS_PER_SEQUENCE = 32
# Minimum lift (frequency in toxic relative to clean documents) and G statistic for a word or stem to be a cue.
_MIN_LIFT, _MIN_G = 10, 12.0
# Cap the term frequency per document, so a single repetitive document cannot create a cue.
_MAX_TERM_FREQUENCY = 4
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic regression weights that map a summary of its marginals to a score."""

    tagger: ChainCrf
    summary_weights: np.ndarray

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's toxicity ``score`` (0 to 1) and its toxic ``spans``.

        A span is a run of words that each have a toxicity probability above 0.5, given as code point
        offsets ``[start, end)``. Null text or text without words has score 0 and no spans.
        """
        return map_texts(
            self._judge, text, f"struct<score: double, spans: {_SPANS_SCHEMA}>"
        )

    def _judge(self, texts: list[str]) -> Iterator[tuple]:
        words = TokenizedTexts(texts)
        marginals = self.tagger.marginals(_extract_features(words), words.counts)
        for doc_slice in words.by_text():
            score = (
                _logistic(
                    _summarize_marginals(marginals[doc_slice]) @ self.summary_weights
                )
                if doc_slice.stop > doc_slice.start
                else 0.0
            )
            yield score, _mask_to_spans(words, doc_slice, marginals[doc_slice] > 0.5)


def score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``score`` and ``spans`` of every row, including duplicates and rows with a null id.

    Null or empty text scores 0. Long texts are tagged in full, and length alone does not raise the
    score. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(id_column, model.judge(text_column).alias("verdict")).select(
        id_column, "verdict.*"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows with null or empty text are kept."""
    return docs.filter(model.judge(text_column)["score"] < threshold)


@scratch_scope()
def train_toxicity_model(
    labelled: DataFrame, max_documents: int = 8_000, max_words: int = 400_000
) -> ToxicityModel:
    """Train a model on rows of ``text`` and toxic ``spans``. Rows with null or empty spans are treated as clean.

    At most ``max_documents`` rows are used, and the tagger is fitted on at most ``max_words`` of their
    words. If there are no spans, the model scores every text as clean.
    """
    spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span["start"] < span["end"]
    )
    examples = labelled.select(
        sanitize_text("text").alias("text"), spans.alias("spans")
    )
    sample = materialize(
        bounded_sample(examples, F.col("text"), max_documents).repartition("text")
    )
    sequences = sample.mapInArrow(
        _build_training_sequences, "features array<array<bigint>>, tags array<boolean>"
    )
    tagger = fit_crf(
        sequences,
        max_words // _WORDS_PER_SEQUENCE,
        ridge=0.1,
        only_features_seen_in=True,
    )
    if not len(tagger.vocabulary):
        return ToxicityModel(tagger, -30 * _summarize_marginals(np.zeros(0)))

    features_col = map_texts(
        partial(_compute_document_features, tagger), "text", "array<double>"
    )
    training_rows = sorted(sample.select(features_col, F.size("spans") > 0).collect())
    features, is_toxic = (np.array(column, float) for column in zip(*training_rows))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - is_toxic * log_odds).sum(), (
            _logistic(log_odds) - is_toxic
        ) @ features

    return ToxicityModel(
        tagger, minimize(loss_and_gradient, features.shape[1], ridge=0.1)
    )


@scratch_scope()
def train_from_document_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on ``labels`` with an id and a ``toxic`` value of 0 or 1. Other values and null ids are ignored.

    At most ``max_documents`` labelled documents are used, up to half of them from each class. A
    document with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = materialize(
        valid_labels.groupBy("id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(texts, "id", "semi")
    )
    toxic, clean = (
        bounded_sample(
            doc_labels.filter(F.col("toxic") == label), F.col("id"), max_documents // 2
        )
        for label in (True, False)
    )
    sample = texts.join(F.broadcast(toxic.union(clean)), "id").select(
        sanitize_text("text").alias("text"), "toxic"
    )
    return train_toxicity_model(
        label_toxic_spans(materialize(sample.distinct())), max_documents
    )


def label_toxic_spans(
    labelled: DataFrame, share: float = 0.02, max_cues: int = 100_000
) -> DataFrame:
    """Derive weak span labels (``text``, ``spans``) from rows of ``text`` and a boolean ``toxic``.

    A cue is a word or stem that is significantly more common in toxic documents; the ``max_cues``
    strongest are used. In each toxic document, the words with the strongest cues are labelled, up to two
    plus ``share`` times the word count. Weaker cues, such as rare words in a heavily duplicated text,
    are left unlabelled.
    """
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    toxic_total, clean_total = (
        max(class_counts.get(label, 0), 1) for label in (True, False)
    )
    doc_cue_counts = map_texts(
        _count_cues, "text", "struct<cue: array<bigint>, uses: array<bigint>>"
    )
    cue_counts = (
        labelled.select("toxic", doc_cue_counts.alias("counted"))
        .select("toxic", F.inline(F.arrays_zip("counted.cue", "counted.uses")))
        .groupBy("cue")
        .agg(
            F.count_if("toxic").alias("toxic_documents"),
            F.sum(F.col("uses") * indicator(F.col("toxic"))).alias("in_toxic"),
            F.sum(F.col("uses") * indicator(~F.col("toxic"))).alias("in_clean"),
        )
        .filter(F.col("toxic_documents") > 1)
    )
    toxic_freq = F.col("in_toxic")
    clean_freq = F.col("in_clean")
    pooled_rate = (toxic_freq + clean_freq) / (toxic_total + clean_total)
    g_statistic = 2 * sum(
        F.zeroifnull(count * F.log(count / (total * pooled_rate)))
        for count, total in ((toxic_freq, toxic_total), (clean_freq, clean_total))
    )
    cues = (
        cue_counts.filter(
            (toxic_freq / toxic_total >= _MIN_LIFT * clean_freq / clean_total)
            & (g_statistic >= _MIN_G)
        )
        .select("cue", g_statistic.alias("strength"))
        .orderBy(F.desc("strength"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    find_spans = partial(
        _find_top_word_spans,
        cues["cue"].combine_chunks(),
        cues["strength"].combine_chunks(),
        share,
    )
    return labelled.select(
        "text",
        map_texts(
            find_spans, F.when(F.col("toxic"), F.col("text")), _SPANS_SCHEMA
        ).alias("spans"),
    )


def _hash_cues(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash each word and its stems. Stem hashes are offset by the stem length to keep feature types distinct."""
    return [
        words.hashes(),
        *(words.hashes(length) + np.uint64(length) for length in _STEM_LENGTHS),
    ]


def _extract_features(words: TokenizedTexts) -> pa.Array:
    """Return the hashed features of each word: its cues, the previous word and the next word."""
    cues = _hash_cues(words)
    prev_hashes = np.roll(cues[0], 1)
    next_hashes = np.roll(cues[0], -1)
    prev_hashes[words.bounds[:-1][words.counts > 0]] = next_hashes[
        words.bounds[1:][words.counts > 0] - 1
    ] = 0
    features = np.column_stack(
        [*cues, prev_hashes + np.uint64(1), next_hashes + np.uint64(2)]
    )
    return pa.FixedSizeListArray.from_arrays(
        features.view(np.int64).ravel(), features.shape[1]
    )


def _count_cues(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = TokenizedTexts(texts)
    cues = np.column_stack(_hash_cues(words)).view(np.int64)
    for doc_slice in words.by_text():
        distinct_cues, counts = np.unique(cues[doc_slice], return_counts=True)
        yield distinct_cues, np.minimum(counts, _MAX_TERM_FREQUENCY)


def _find_top_word_spans(
    cues: pa.Array, strengths: pa.Array, share: float, texts: list[str]
) -> Iterator[list]:
    words = TokenizedTexts(texts)
    word_cues = np.stack(_hash_cues(words)).view(np.int64)
    cue_strengths = strengths.take(pc.index_in(word_cues.ravel(), cues)).fill_null(0)
    word_strengths = cue_strengths.to_numpy().reshape(word_cues.shape).max(axis=0)
    for doc_slice in words.by_text():
        mask = word_strengths[doc_slice] > 0
        mask[
            np.argsort(-word_strengths[doc_slice], kind="stable")[
                2 + math.floor(share * len(mask)) :
            ]
        ] = False
        yield _mask_to_spans(words, doc_slice, mask)


def _build_training_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split texts into word sequences, tagging each word by whether it overlaps a span."""
    for chunk in (
        chunk
        for batch in batches
        for chunk in split_into_chunks(batch, pc.binary_length(batch["text"]))
    ):
        words = TokenizedTexts(chunk["text"].to_pylist())
        tags = np.zeros(len(words), bool)
        for doc_slice, spans in zip(words.by_text(), chunk["spans"].to_pylist()):
            for span in spans:
                start_index = np.searchsorted(
                    words.ends[doc_slice], span["start"], "right"
                )
                tags[doc_slice][
                    start_index : np.searchsorted(words.starts[doc_slice], span["end"])
                ] = True
        offsets = [
            *(
                offset
                for doc_slice in words.by_text()
                for offset in range(
                    doc_slice.start, doc_slice.stop, _WORDS_PER_SEQUENCE
                )
            ),
            len(words),
        ]
        columns = {
            "features": _extract_features(words).cast(pa.list_(pa.int64())),
            "tags": tags,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            }
        )


def _compute_document_features(
    tagger: ChainCrf, texts: list[str]
) -> Iterator[np.ndarray]:
    words = TokenizedTexts(texts)
    marginals = tagger.marginals(_extract_features(words), words.counts)
    return (_summarize_marginals(marginals[doc_slice]) for doc_slice in words.by_text())


def _summarize_marginals(marginals: np.ndarray) -> np.ndarray:
    """Return an intercept, the two highest marginals and the mean marginal in percent, capped at 1.

    The mean is taken over at least 100 words. None of these features grows with text length alone.
    """
    second_highest, highest = np.partition(np.append(marginals, (0, 0)), -2)[-2:]
    return np.array(
        [
            1,
            highest,
            second_highest,
            min(100 * marginals.sum() / max(len(marginals), 100), 1),
        ]
    )


def _mask_to_spans(
    words: TokenizedTexts, doc_slice: slice, mask: np.ndarray
) -> list[tuple[int, int]]:
    """Convert one text's boolean word mask to ``(start, end)`` spans, merging consecutive words."""
    if not mask.any():
        return []
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(
        zip(
            words.starts[doc_slice][bounds[::2]].tolist(),
            words.ends[doc_slice][bounds[1::2] - 1].tolist(),
        )
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
