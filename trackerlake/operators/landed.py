"""Parse landed JSON Lines files into raw rows. A file with any malformed line is rejected entirely."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.envelopes import (
    is_blank,
    line_payload,
    parse_envelope_payload,
)
from trackerlake.functions.json_values import quote_numbers
from trackerlake.functions.rows import evaluate_once
from trackerlake.schemas import KINDS

FILE_KEY = ("sync_id", "kind")
FILE_COLUMNS = (*FILE_KEY, "repo", "tag", "landed_at")


def split_file_lines(files: DataFrame) -> DataFrame:
    """Deduplicate files of a known kind and split them into one row per ``line``, with its ``line_no``.

    An empty file produces one blank line, so every file is still reported.
    """
    unique_files = files.filter(F.col("kind").isin(*KINDS)).dropDuplicates(
        list(FILE_KEY)
    )
    lines = unique_files.select(
        *FILE_COLUMNS, F.posexplode(_lines()).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` with its ``payload`` text and an ``is_bad`` flag, which is null for blank lines."""
    parsed_lines = lines.withColumn(
        "payload", evaluate_once(line_payload(F.col("line")))
    )
    return parsed_lines.withColumn(
        "is_bad", F.when(~is_blank(F.col("line")), F.isnull("payload"))
    ).drop("line")


def validate_files(parsed_lines: DataFrame) -> DataFrame:
    """Count the non-blank and malformed lines in each file, and find the first malformed line."""
    return parsed_lines.groupBy(*FILE_COLUMNS).agg(
        F.count("is_bad").alias("line_count"),
        F.count_if("is_bad").alias("bad_lines"),
        F.min(F.when(F.col("is_bad"), F.col("line_no"))).alias("first_bad_line"),
    )


def raw_rows(parsed_lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Convert parsed lines to raw rows with their ``kind``, excluding files that failed validation."""
    rejected_files = validation_results.filter(F.col("bad_lines") > 0)
    valid_lines = parsed_lines.filter(~F.col("is_bad")).join(
        rejected_files, list(FILE_KEY), "left_anti"
    )
    return valid_lines.select(*FILE_KEY, "line_no", "repo", "landed_at", "payload")


def parse_valid_records(files: DataFrame, kind: str) -> DataFrame:
    """Parse the valid files of the given kind into ``record`` rows for downstream field extraction.

    Each file is validated within its own row, so each line is parsed once and no shuffle is needed.
    Files are not deduplicated: a file delivered twice is read twice.
    """
    numbered_lines = F.transform(
        _lines(), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("line"))
    )
    parsed_entries = F.transform(
        F.filter(numbered_lines, lambda entry: ~is_blank(entry["line"])),
        lambda entry: entry.withField(
            "record", parse_envelope_payload(quote_numbers(entry["line"]))
        ).dropFields("line"),
    )
    parsed_files = files.filter(F.col("kind") == kind).withColumn(
        "entries", evaluate_once(parsed_entries)
    )
    valid_files = parsed_files.filter(
        F.forall("entries", lambda entry: entry["record"].isNotNull())
    )
    return valid_files.select("sync_id", "repo", "landed_at", F.inline("entries"))


def _lines() -> Column:
    return F.split("content", "\n")
