"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line repeated a million times on one site is kept, while a licence notice on ten sites is removed. Text is
split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace. Blank
lines are always kept. Everything here runs in the JVM.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.llm.tables import document_key, wrap_rows_with_key
from trackerlake.operators.joins import join_splittable
from trackerlake.scratch import keep_beyond_scope, materialize, scratch_scope

MIN_SITES = 10
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STANDARD_ERRORS = 6
_WHITE_SPACE = " \t\r\f\v"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from each document.

    The remaining lines keep their order and content. If ``count_column`` is given, it holds the number
    of lines removed. A text containing only boilerplate becomes empty, and a null text stays null. Rows with
    a null site are cleaned but excluded from site counts. Duplicate rows and null ids are preserved.
    Texts may be of any length, other columns pass through, and empty input returns no rows.
    """
    removals_df = _find_boilerplate_lines(
        docs, min_sites, site_column, id_column, text_column
    )
    text = F.col("row")[text_column]
    removed_indices = F.col("removed")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    cleaned_text = F.array_join(
        F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
    )
    row = F.col("row").withField(
        text_column, F.when(removed_indices.isNull(), text).otherwise(cleaned_text)
    )
    if count_column:
        row = row.withField(
            count_column, F.zeroifnull(F.array_size(removed_indices)).cast("bigint")
        )
    return (
        wrap_rows_with_key(docs, id_column, text_column)
        .join(removals_df, "doc", "left")
        .withColumn("lines", F.when(removed_indices.isNotNull(), F.split(text, "\n")))
        .select(F.inline(F.array(row)))
    )


@scratch_scope()
def widespread_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the hashes that appear on at least ``min_sites`` sites, given (``line_hash``, ``site``) rows.

    Each task shuffles at most one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, regardless
    of the line's frequency. Exact distinct counts are computed only for estimates near the threshold.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    line_sites_df = lines.filter(F.col("site").isNotNull()).select("line_hash", "site")
    margin = max(
        1.0, min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    estimates_df = line_sites_df.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("sites")
    )
    candidates_df = materialize(
        estimates_df.filter(F.col("sites") >= min_sites - margin)
    )

    is_above_margin = F.col("sites") > min_sites + margin
    borderline_df = join_splittable(
        line_sites_df, candidates_df.filter(~is_above_margin), ["line_hash"], "semi"
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        F.count_distinct("site").alias("sites")
    )
    widespread_df = candidates_df.filter(is_above_margin).union(
        exact_counts_df.filter(F.col("sites") >= min_sites)
    )
    return keep_beyond_scope(materialize(widespread_df.select("line_hash")))


@scratch_scope()
def _find_boilerplate_lines(
    docs: DataFrame, min_sites: int, site_column: str, id_column: str, text_column: str
) -> DataFrame:
    """Return each ``doc`` key that has boilerplate, with the indices of those lines in ``removed``."""
    trimmed_line = F.btrim("line", F.lit(_WHITE_SPACE))
    lines = materialize(
        docs.select(document_key(id_column, text_column), site_column, text_column)
        .toDF("doc", "site", "text")
        .select(
            "doc", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(trimmed_line != "")
        .select("doc", "site", "number", F.xxhash64(trimmed_line).alias("line_hash"))
    )
    boilerplate_df = lines.join(widespread_lines(lines, min_sites), "line_hash", "semi")
    return keep_beyond_scope(
        materialize(
            boilerplate_df.groupBy("doc").agg(F.collect_set("number").alias("removed"))
        )
    )
