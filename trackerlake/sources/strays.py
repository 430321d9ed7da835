"""Warnings for files skipped by folder readers."""

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SkippedFilesWarning(UserWarning):
    """A folder contains files that do not match the expected layout, so their records are not read."""


def warn_on_skipped_files(
    spark: SparkSession, folder: str, select_skipped: Callable[[DataFrame], DataFrame]
) -> None:
    """Warn if ``select_skipped`` returns the ``path`` of any file under ``folder``. No file is opened."""
    paths_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    count, example_path = (
        select_skipped(paths_df).agg(F.count("*"), F.min("path")).first()
    )
    if count:
        warnings.warn(
            f"Skipping {count} of the files in {folder}, such as {example_path}",
            SkippedFilesWarning,
            3,
        )
