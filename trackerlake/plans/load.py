"""Load landed files into the raw tables.

Both jobs take numbered lines, as returned by ``split_file_lines`` for a table of files, or by
``LandingZone.lines`` and ``read_flat_landing`` for directories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.operators.landed import FILE_KEY, validate_files, parse_lines, raw_rows
from trackerlake.scratch import (
    keep_beyond_scope,
    materialize,
    materialize_and_measure,
    scratch_scope,
)
from trackerlake.sources.raw import RawTables


@scratch_scope()
def load_files(lines: DataFrame, raw: RawTables) -> DataFrame:
    """Append valid files to the raw tables, and return the validation result for each file.

    A file with a malformed line is skipped entirely and does not block other files. The lines are
    read and parsed once.
    """
    parsed = materialize(parse_lines(lines))
    validation_results, file_count = materialize_and_measure(validate_files(parsed))
    if file_count:
        raw.append(validation_results, raw_rows(parsed, validation_results))
    return keep_beyond_scope(validation_results)


def load_new_files(lines: DataFrame, raw: RawTables) -> DataFrame:
    """Load only files that are not in the ledger, so each is loaded exactly once across restarts."""
    return load_files(lines.join(raw.ledger(), list(FILE_KEY), "left_anti"), raw)


def count_rows_per_file(raw: RawTables) -> DataFrame:
    """Return the ledger with ``raw_rows``, each file's actual row count in the raw tables."""
    row_counts = raw.read_both().groupBy(*FILE_KEY).agg(F.count("*").alias("raw_rows"))
    return raw.ledger().join(row_counts, list(FILE_KEY), "left").fillna({"raw_rows": 0})
