"""Rebuild the raw tables from a landing zone with flat file names, and report data loss.

With the layout ``owner_name/kind/tag.jsonl``, a later file overwrites an earlier one at the same path,
even one from another repo. A replay therefore cannot recover everything that was originally loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.envelopes import flat_landing_key
from trackerlake.functions.fields import integer_field, time_field
from trackerlake.operators.curate import with_fields
from trackerlake.operators.joins import join_null_safe
from trackerlake.operators.landed import FILE_KEY, validate_files, parse_lines, raw_rows
from trackerlake.operators.ordered import get_last_per_group
from trackerlake.scratch import materialize
from trackerlake.sources.raw import RawTables

_VERSION_FIELDS = {"id": integer_field("id"), "updated_at": time_field("updated_at")}


def replay_landing(lines: DataFrame, root: str) -> DataFrame:
    """Load valid files still in the landing zone into the raw tables under ``root``, and report on all files.

    ``lines`` comes from ``split_file_lines`` for a table of all files ever landed, or from
    ``read_flat_landing`` for a directory. ``root`` must be empty or contain only an earlier replay of
    these files, which is resumed without duplicating rows.

    Each file's status is ``overwritten``, ``rejected`` or ``recovered``. ``versions_lost`` counts the
    record versions on its valid lines that appear in no recovered file of the same kind.
    """
    key_columns = list(FILE_KEY)
    parsed = materialize(parse_lines(lines))
    files = materialize(
        validate_files(parsed).withColumn(
            "landing_key", flat_landing_key(F.col("kind"))
        )
    )
    latest_files = get_last_per_group(files, ["landing_key"], ["landed_at", "sync_id"])

    raw = RawTables(lines.sparkSession, root)
    if not raw.read_both().join(latest_files, key_columns, "left_anti").isEmpty():
        raise ValueError(
            f"The raw tables under {root} hold other files than the zone. Replay into a new root."
        )
    pending_files = materialize(
        latest_files.join(raw.ledger(), key_columns, "left_anti")
    )
    if not pending_files.isEmpty():
        raw.append(
            pending_files,
            raw_rows(
                parsed.join(pending_files, key_columns, "left_semi"), pending_files
            ),
        )

    recovered_rows = raw.read_both()
    recovered_counts = recovered_rows.groupBy(*key_columns).agg(
        F.count("*").alias("rows_recovered")
    )
    unrecovered_lines = parsed.join(recovered_counts, key_columns, "left_anti")
    lost_versions = join_null_safe(
        _get_distinct_versions(unrecovered_lines, *key_columns),
        _get_distinct_versions(recovered_rows, "kind"),
        ["kind", *_VERSION_FIELDS],
        "left_anti",
    )
    status = F.when(F.col("bad_lines") > 0, "rejected").otherwise("recovered")
    return (
        files.join(
            latest_files.select(*key_columns, status.alias("status")),
            key_columns,
            "left",
        )
        .join(recovered_counts, key_columns, "left")
        .join(
            lost_versions.groupBy(*key_columns).agg(
                F.count("*").alias("versions_lost")
            ),
            key_columns,
            "left",
        )
        .fillna({"status": "overwritten", "rows_recovered": 0, "versions_lost": 0})
        .withColumn("lines_lost", F.col("line_count") - F.col("rows_recovered"))
        .select(
            *key_columns,
            "repo",
            "landing_key",
            "status",
            "rows_recovered",
            "lines_lost",
            "versions_lost",
        )
    )


def _get_distinct_versions(df: DataFrame, *group_columns: str) -> DataFrame:
    return (
        with_fields(df, _VERSION_FIELDS)
        .dropna(subset=["id"])
        .select(*group_columns, *_VERSION_FIELDS)
        .distinct()
    )
