"""Detect benchmark contamination with greedy string tiling, even if parts of an item were reordered.

A tile is a run of at least ``min_match`` words shared by an item and a document. Tiles are selected
longest first and never overlap. An item has leaked if they cover at least ``min_coverage`` of its words.
Case, punctuation and whitespace are ignored, and words are compared by 64-bit hashes.

1. A seed is the hash of an n-gram of ``min_match`` words. One scan reduces each document to an excerpt:
   the words covered by seeds that pass a Bloom filter of the benchmark seeds. Every tile falls within the
   excerpt, so tiling it is equivalent to tiling the document, and no document text is shuffled.
2. Excerpts and items are joined on seeds. Pairs that share too few to reach ``min_coverage`` are pruned.
3. The remaining candidate pairs are tiled using Running Karp-Rabin matching.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.tables import document_key, wrap_rows_with_key, map_rows, map_texts
from trackerlake.llm.words import HASH_BASE, TokenizedTexts, mix_bits
from trackerlake.operators.joins import join_splittable
from trackerlake.scratch import (
    keep_beyond_scope,
    materialize,
    materialize_and_measure,
    scratch_scope,
)

MIN_MATCH = 4
# Well below 0.5 because boilerplate removal strips the inner lines of an item that many sites quote.
MIN_COVERAGE = 0.3

# Maximum number of 64-bit Bloom filter blocks (32 MB). A fuller filter only lets more false positives into the join.
_MAX_FILTER_CELLS = 1 << 22
# A seed's low bits select its block, and the six bits at each of these offsets select a bit within it.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
# Placeholder for a run of words omitted from an excerpt.
_GAP = 0
_PRIME = (1 << 61) - 1
_EXCERPT_SCHEMA = "struct<seeds: array<bigint>, words: array<bigint>, starts: array<int>, ends: array<int>>"
_TILES_SCHEMA = "array<struct<item_word: int, excerpt_word: int, words: int>>"


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag whether each row of ``docs`` contains a leaked item from ``benchmark`` (``item_id``, ``text``).

    Returns the id, ``contaminated``, the ``leaked_items`` count, and the ``item_id``, ``coverage`` and
    ``tiles`` of the highest-coverage item, breaking ties by smallest item id. Each tile has ``start`` and
    ``end`` code point offsets in the document, a zero-based ``item_word`` offset, and its length in ``words``.
    A clean row has coverage 0, a null item id and no tiles.

    Texts that are null, empty or shorter than ``min_match`` words never match, on either side.
    Duplicate documents each get an output row, duplicate items count once, and ids may be null.
    Text is never truncated, other columns are ignored, and an empty benchmark yields no matches.
    """
    leaks = _find_leaks(
        docs, benchmark, min_match, min_coverage, id_column, text_column
    )
    best_match = F.min_by(
        F.struct("item", "coverage", "tiles"), F.struct(-F.col("coverage"), "item")
    )
    leaks_per_doc = leaks.groupBy("doc").agg(
        F.sum("copies").alias("leaked_items"), best_match.alias("best")
    )
    doc_keys = docs.select(document_key(id_column, text_column).alias("doc"))
    return join_splittable(doc_keys, leaks_per_doc, ["doc"], "left").select(
        F.col("doc.id").alias(id_column),
        F.col("leaked_items").isNotNull().alias("contaminated"),
        F.zeroifnull("leaked_items").alias("leaked_items"),
        F.col("best.item.id").alias("item_id"),
        F.zeroifnull("best.coverage").alias("coverage"),
        F.coalesce("best.tiles", F.array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` marks as contaminated, preserving all columns."""
    leaks = _find_leaks(
        docs, benchmark, min_match, min_coverage, id_column, text_column
    )
    return (
        wrap_rows_with_key(docs, id_column, text_column)
        .join(leaks.select("doc"), "doc", "anti")
        .select("row.*")
    )


def greedy_tiles(
    item: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling, returning each tile's position in ``item``, position in ``text`` and length.

    Ties in length are broken by position in the item, then in the text. Each pass uses rolling
    hashes to find matches of at least the search length, then halves that length.
    """
    # Words covered by a tile are replaced with None.
    item, text = list(item), list(text)
    tiles = []

    def words_match(item_pos: int, text_pos: int) -> bool:
        in_range = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return (
            in_range and item[item_pos] is not None and item[item_pos] == text[text_pos]
        )

    for search_length in _search_lengths(min(len(item), len(text)), min_match):
        positions_by_hash = defaultdict(list)
        for item_pos, window_hash in _rolling_hashes(item, search_length):
            positions_by_hash[window_hash].append(item_pos)
        matches = []
        for text_pos, window_hash in (
            _rolling_hashes(text, search_length) if positions_by_hash else ()
        ):
            for item_pos in positions_by_hash.get(window_hash, ()):
                if not words_match(item_pos - 1, text_pos - 1):
                    length = search_length
                    while words_match(item_pos + length, text_pos + length):
                        length += 1
                    heapq.heappush(matches, (-length, item_pos, text_pos))

        untiled_count = len(item) - item.count(None)
        while matches and untiled_count >= search_length:
            neg_length, item_pos, text_pos = heapq.heappop(matches)
            for is_match, run in groupby(
                [
                    words_match(item_pos + offset, text_pos + offset)
                    for offset in range(-neg_length)
                ]
            ):
                length = len(list(run))
                if is_match and length == -neg_length:
                    tiles.append((item_pos, text_pos, length))
                    item[item_pos : item_pos + length] = text[
                        text_pos : text_pos + length
                    ] = [None] * length
                    untiled_count -= length
                elif is_match and length >= search_length:
                    heapq.heappush(matches, (-length, item_pos, text_pos))
                item_pos, text_pos = item_pos + length, text_pos + length
    return sorted(tiles)


@scratch_scope()
def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``doc``, ``item``, ``coverage`` and ``tiles`` for each pair that meets ``min_coverage``.

    Items with identical text are deduplicated before matching and counted in ``copies``.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1."
        )
    hashed = map_texts(
        partial(_hash_items, min_match),
        "text",
        "struct<words: array<bigint>, seeds: array<bigint>>",
    )
    items, seed_count = materialize_and_measure(
        benchmark.select("item_id", "text")
        .distinct()
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("copies"))
        .select(
            document_key("item_id", "text").alias("item"),
            "copies",
            hashed.alias("hashed"),
        )
        .select("item", "copies", "hashed.*")
        .withColumn("needed", F.ceil(F.round(F.size("words") * min_coverage, 9))),
        F.sum(F.size("seeds")),
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, seed_count or 0)
    )
    excerpt = map_texts(
        partial(_extract_excerpts, seed_filter, min_match), text_column, _EXCERPT_SCHEMA
    )
    excerpts = materialize(
        docs.select(
            document_key(id_column, text_column).alias("doc"), excerpt.alias("excerpt")
        )
        .filter(F.col("excerpt").isNotNull())
        .dropDuplicates(["doc"])
    )
    seed_filter.unpersist()

    candidates = (
        excerpts.select("doc", F.explode("excerpt.seeds").alias("seed"))
        .join(_select_distinctive_seeds(items, min_match), "seed")
        .groupBy("doc", "item", "shortfall")
        .count()
        .filter(F.col("count") * min_match >= F.col("shortfall"))
    )
    tiles = map_rows(
        partial(greedy_tiles, min_match=min_match),
        "words",
        "excerpt.words",
        returns=_TILES_SCHEMA,
    )
    tiled_pairs = (
        candidates.join(items, "item").join(excerpts, "doc").withColumn("tiles", tiles)
    )
    covered_count = F.aggregate(
        "tiles", F.lit(0), lambda acc, tile: acc + tile["words"]
    )
    tile_spans = F.transform(
        "tiles",
        lambda tile: F.struct(
            F.get("excerpt.starts", tile["excerpt_word"]).alias("start"),
            F.get("excerpt.ends", tile["excerpt_word"] + tile["words"] - 1).alias(
                "end"
            ),
            tile["item_word"].alias("item_word"),
            tile["words"].alias("words"),
        ),
    )
    leaks = tiled_pairs.filter(covered_count >= F.col("needed")).withColumn(
        "coverage", covered_count / F.size("words")
    )
    return keep_beyond_scope(
        materialize(
            leaks.select("doc", "item", "copies", "coverage", tile_spans.alias("tiles"))
        )
    )


def _select_distinctive_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Drop each item's most frequent seeds and return the rest with the number of words they must cover.

    A phrase shared by many items would fan out the join for every document containing it. Each item
    therefore drops its most frequent seeds as long as those alone cannot meet the coverage threshold,
    which causes no false negatives. ``shortfall`` is the number of words left to cover.
    """
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("place", "seed"))
    seeds_with_counts = join_splittable(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), ["seed"]
    )
    sorted_seeds = F.sort_array(F.collect_list(F.struct("place", "seed", "uses")))
    seeds_per_item = seeds_with_counts.groupBy("item", "needed").agg(
        sorted_seeds.alias("seeds")
    )
    # For each word, the highest frequency among the seeds that cover it.
    frequency_per_word = F.transform(
        F.sequence(F.lit(0), F.size("seeds") + min_match - 2),
        lambda pos: F.array_max(
            F.array(
                *(F.get("seeds", pos - offset)["uses"] for offset in range(min_match))
            )
        ),
    )
    frequency_cutoff = F.element_at(
        "word_uses", F.greatest(F.col("needed").cast("int"), F.lit(1))
    )
    pruned_word_count = F.array_position("word_uses", frequency_cutoff) - 1
    return (
        seeds_per_item.withColumn(
            "word_uses", F.sort_array(frequency_per_word, asc=False)
        )
        .withColumn("shortfall", F.col("needed") - pruned_word_count)
        .select(
            "item",
            "shortfall",
            F.inline(F.filter("seeds", lambda seed: seed["uses"] <= frequency_cutoff)),
        )
    )


def _build_bloom_filter(items: DataFrame, seed_count: int) -> np.ndarray:
    blocks = np.zeros(min(4 << seed_count.bit_length(), _MAX_FILTER_CELLS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    nonzero_blocks = (
        items.select(F.explode("seeds").alias("seed"))
        .groupBy(F.pmod("seed", F.lit(len(blocks))).alias("cell"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    blocks[nonzero_blocks["cell"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks


def _hash_words_and_seeds(
    words: TokenizedTexts, min_match: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the seed starting at that word. A text's trailing seeds extend past its end."""
    hashes = words.hashes()
    shifted_hashes = (np.roll(hashes, -offset) for offset in range(min_match))
    seeds = mix_bits(
        reduce(
            lambda acc, word_hash: acc * np.uint64(HASH_BASE) + word_hash,
            shifted_hashes,
        )
    )
    return hashes.view(np.int64), seeds.view(np.int64)


def _hash_items(min_match: int, texts: list[str]) -> Iterator[tuple]:
    words = TokenizedTexts(texts)
    hashes, seeds = _hash_words_and_seeds(words, min_match)
    return (
        (hashes[span], seeds[span.start : max(span.stop - min_match + 1, 0)])
        for span in words.by_text()
    )


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, texts: list[str]
) -> list[tuple | None]:
    """Return each text's excerpt, or None if none of its seeds pass the Bloom filter."""
    words = TokenizedTexts(texts)
    blocks = seed_filter.value
    hashes, seeds = _hash_words_and_seeds(words, min_match)
    seed_blocks = blocks[seeds & (len(blocks) - 1)]
    hits = np.flatnonzero(seed_blocks)
    for shift in _BLOOM_FILTER_SHIFTS:
        hits = hits[seed_blocks[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    within_text = hits + min_match <= words.bounds[text_indices + 1]
    text_indices, split_points = np.unique(text_indices[within_text], return_index=True)

    excerpts = [None] * len(texts)
    for text_index, seed_starts in zip(
        text_indices, np.split(hits[within_text], split_points[1:])
    ):
        word_indices = np.unique(seed_starts[:, None] + np.arange(min_match))
        gaps = np.flatnonzero(np.diff(word_indices) > 1) + 1
        columns = (
            np.insert(column[word_indices], gaps, _GAP)
            for column in (hashes, words.starts, words.ends)
        )
        excerpts[text_index] = (
            np.unique(seeds[seed_starts]).tolist(),
            *(column.tolist() for column in columns),
        )
    return excerpts


def _search_lengths(max_length: int, min_length: int) -> Iterator[int]:
    while max_length > min_length:
        yield max_length
        max_length //= 2
    yield min_length


def _rolling_hashes(words: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of every window of ``length`` words that overlaps no tile."""
    outgoing_factor = pow(HASH_BASE, length, _PRIME)
    run_length = window_hash = 0
    for pos, word in enumerate(words):
        if word is None:
            run_length = window_hash = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * HASH_BASE
            + word
            - (words[pos - length] * outgoing_factor if run_length > length else 0)
        ) % _PRIME
        if run_length >= length:
            yield pos - length + 1, window_hash
