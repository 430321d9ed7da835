"""Pipeline that cleans, deduplicates and packs raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each stage takes the
session, the previous stage's output, and that directory. Every stage except the last preserves its
input columns, regardless of their names. No stage truncates text for performance, and all stages
accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm import decontamination, line_dedup, queries, simhash, toxicity
from trackerlake.scratch import keep_beyond_scope, materialize, release, scratch_scope
from trackerlake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        *(queries.read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return toxicity.drop_toxic(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    return line_dedup.remove_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 30% of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed pieces with their token ids and positions. Null or empty text becomes one EOS token."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing an
    executor recomputes only part of one stage. Intermediate data is deleted as soon as the stage that
    uses it finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            result = keep_beyond_scope(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
