"""Run each corpus operator with its production settings on a full table from a data directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_extraction,
    line_dedup,
    packing,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from trackerlake.llm.tokenizing import load_tokenizer
from trackerlake.llm.url_filter import SiteRule
from trackerlake.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CHAT_TOKENIZER = "byte_bpe_50k.json"
ARROW_BATCH_SIZE = "2m"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 30% of a benchmark item, in any order, and locate the overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.train_on_crawl(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum of its token ids."""
    return pack(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A quarter of the labels is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, with a digest of the spans matched by known patterns."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(
            secret_scan.format_spans(filter_spans_by_kind(*secret_scan.PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans_by_kind("random")).cast("bigint").alias("n_random"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with token ids and loss masks."""
    examples = chat.render_per_speaker(read_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(examples, load_tokenizer(CHAT_TOKENIZER)).drop(
        "messages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs, count_column="removed_lines")


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and report which copy of each text is kept."""
    index = exact_dedup.DigestIndex(spark, index_dir or new_scratch_path(spark))
    dedup_results = exact_dedup.deduplicate(
        read_table(spark, data_dir, "documents"), index, steps=2
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    Also sets the session's Arrow batch size to ``ARROW_BATCH_SIZE`` unless it is already configured.
    Spark's default is far more than a task processes at once, and each batch is held twice in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    return toxicity.train_from_document_labels(docs, labels.filter(~_is_held_out()))


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences and return each piece with its token ``ids`` and their CRC-32."""
    tokenizer = load_tokenizer(PACKING_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        docs, tokenizer, END_OF_DOCUMENT, wordwise=True
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
