"""The append-only raw tables and the ledger of files loaded into them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators.joins import union_issues_and_prs
from trackerlake.schemas import ISSUES, KINDS, PRS, RAW_SCHEMA
from trackerlake.session import run_concurrently
from trackerlake.sources.batches import BatchLog

LEDGER_SCHEMA = (
    "sync_id bigint, kind string, repo string, tag string, landed_at timestamp, "
    "line_count bigint, bad_lines bigint, first_bad_line int"
)


class RawTables:
    """``raw_issues``, ``raw_prs`` and their ``ledger`` under one root.

    A load writes one batch to each of the three tables, the ledger last, and readers only see loads
    recorded in the ledger. This makes loads atomic: issues, pull requests and ledger entries become
    visible together, and an interrupted load is never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._rows = {
            kind: BatchLog(spark, f"{root}/raw_{kind}", RAW_SCHEMA) for kind in KINDS
        }
        self._ledger = BatchLog(spark, f"{root}/ledger", LEDGER_SCHEMA)

    def loads(self) -> list[int]:
        """Return the committed load numbers."""
        return self._ledger.batches()

    def ledger(self) -> DataFrame:
        """Return every file that was loaded, or rejected for its ``bad_lines``, with its ``load_no``."""
        return self._ledger.read(numbered=True).withColumnRenamed("batch", "load_no")

    def read(self, kind: str) -> DataFrame:
        """Read the raw table for ``kind``."""
        return self._rows[kind].read(self.loads())

    def stream(self, kind: str) -> DataFrame:
        """Stream the committed loads of the raw table for ``kind``."""
        return self._rows[kind].stream(self.loads())

    def read_both(self) -> DataFrame:
        """Return the union of both raw tables, with a ``kind`` column identifying the source."""
        return union_issues_and_prs(self.read(ISSUES), self.read(PRS))

    def append(self, files_df: DataFrame, records_df: DataFrame) -> None:
        """Append each row of ``records_df`` to the table for its ``kind``, and record ``files_df`` in the ledger."""
        load_no = self._ledger.next_batch()

        def write_raw_table(kind: str) -> None:
            table = self._rows[kind]
            table.write(
                records_df.filter(F.col("kind") == kind).to(table.schema), load_no
            )

        run_concurrently(
            self._spark, *(partial(write_raw_table, kind) for kind in KINDS)
        )
        self._ledger.append(files_df, load_no)
