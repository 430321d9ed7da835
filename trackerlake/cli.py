"""Sync, load, refresh and digest the tables under one root, or run any ready-made query."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerlake.operators.landed import split_file_lines
from trackerlake.operators.reports import (
    make_echo_model,
    make_prompt_length_model,
    build_repo_reports,
    with_prompt,
)
from trackerlake.operators.versions import RECENCY_ORDER
from trackerlake.plans import analyses, digest, load, refresh, replay, sync
from trackerlake.queries import (
    audits,
    bugs,
    contributors,
    curation,
    digests,
    ingestion,
    learning,
    metrics,
    relations,
    streams,
)
from trackerlake.queries.common import CALENDAR_START
from trackerlake.schemas import ISSUES, KINDS, PRS
from trackerlake.session import build_session
from trackerlake.sources.inputs import read_input, read_page_files, stream_input
from trackerlake.sources.landing import (
    LandingZone,
    read_flat_landing,
    stream_flat_landing,
)
from trackerlake.sources.raw import RawTables
from trackerlake.sources.warehouse import Warehouse
from trackerlake.streaming import ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, on the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the query modules, by name."""
    modules = (
        ingestion,
        curation,
        metrics,
        bugs,
        digests,
        audits,
        relations,
        contributors,
        learning,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and append the records of fetched pages."""
    if args.page_files:
        pages = (read_page_files(spark, f"{args.page_files}/{kind}") for kind in KINDS)
    else:
        pages = (
            read_input(spark, args.data, name) for name in ("issue_pages", "pr_pages")
        )
    outcomes = sync.sync_repos(
        read_input(spark, args.data, "sync_requests"), *pages, args.root
    )
    outcomes.groupBy("status").agg(
        F.count("*").alias("syncs"), *(F.sum(kind).alias(kind) for kind in KINDS)
    ).show()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed files that are not loaded yet."""
    checked = load.load_new_files(
        _read_landed_lines(spark, args), RawTables(spark, args.root)
    )
    checked.groupBy("kind", (F.col("bad_lines") == 0).alias("loaded")).count().show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do the same as a stream, which reads only the files that have arrived since its last run."""
    if args.landing_zone:
        ingest.ingest_zone(LandingZone(spark, args.landing_zone), args.root)
    elif args.flat_landing:
        requests = read_input(spark, args.data, "sync_requests")
        ingest.ingest_files(stream_flat_landing(args.flat_landing, requests), args.root)
    else:
        ingest.ingest_files(stream_input(spark, args.data, "landing_files"), args.root)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw tables in a new root from the files that survive under flat names."""
    report = replay.replay_landing(_read_landed_lines(spark, args), args.root)
    report.groupBy("kind", "status").sum(
        "rows_recovered", "lines_lost", "versions_lost"
    ).show()


def _aggregate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace only curated_issues and weekly_issue_cohorts."""
    refresh.aggregate_daily(
        _create_warehouse(spark, args), RawTables(spark, args.root).read(ISSUES)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace all curated and metric tables."""
    raw = RawTables(spark, args.root)
    warehouse = _create_warehouse(spark, args)
    newest_by = RECENCY_ORDER if args.newest_only else None
    refresh.refresh_tables(
        warehouse, raw.read(ISSUES), raw.read(PRS), args.start, args.as_of, newest_by
    )
    refresh.compute_control_totals(warehouse).show(truncate=False)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the typed tables of current records, and the analysis tables built from them."""
    raw = RawTables(spark, args.root)
    warehouse = _create_warehouse(spark, args)
    analyses.store_current_records(warehouse, raw.read(ISSUES), raw.read(PRS))
    analyses.store_analyses(warehouse, args.start, args.as_of)


def _digest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask a model about the refreshed tables and store its answer."""
    warehouse = _create_warehouse(spark, args)
    tables = warehouse.table("weekly_velocity"), warehouse.table("bug_hotspots")
    if args.per_repo:
        prompts = with_prompt(build_repo_reports(*tables, args.as_of))
        digest.write_repo_digests(
            prompts, args.root, args.as_of, args.model or make_echo_model()
        )
    else:
        digest.write_weekly_digest(
            *tables, args.root, args.as_of, args.model or make_prompt_length_model()
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and show its first rows, or write them all."""
    query = get_builtin_queries()[args.name]
    accepted = inspect.signature(query).parameters.keys()
    options = {
        name: getattr(args, name)
        for name in ("start", "as_of", "root")
        if getattr(args, name)
    }
    if args.root and "warehouse" in accepted:
        options["warehouse"] = _create_warehouse(spark, args)
        if "root" not in accepted:
            del options["root"]
    if unknown := options.keys() - accepted:
        raise SystemExit(f"{args.name} does not take: {', '.join(sorted(unknown))}")
    if args.stored and "source" not in accepted:
        raise SystemExit(f"{args.name} needs more than the stored current records.")

    source = (
        Warehouse(spark, args.namespace, f"{args.data}/tables")
        if args.stored
        else args.data
    )
    result = query(spark, source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _read_landed_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.landing_zone:
        return LandingZone(spark, args.landing_zone).lines()
    if args.flat_landing:
        return read_flat_landing(
            args.flat_landing, read_input(spark, args.data, "sync_requests")
        )
    return split_file_lines(read_input(spark, args.data, "landing_files"))


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.namespace, f"{args.root}/tables")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trackerlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    data, root, namespace, day = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    root.add_argument(
        "--root", required=True, help="the folder under which everything is stored"
    )
    namespace.add_argument(
        "--namespace", default="tracker", help="the namespace of the result tables"
    )
    day.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    syncing = command(_sync, data, root)
    syncing.add_argument(
        "--page-files",
        metavar="FOLDER",
        help="read FOLDER/<kind>/<sync id>/page-<n>.json instead",
    )

    for run in (_load, _ingest, _replay):
        landed = command(run, data, root).add_mutually_exclusive_group()
        landed.add_argument(
            "--landing-zone",
            metavar="FOLDER",
            help="read the landing folder of a sync instead",
        )
        landed.add_argument(
            "--flat-landing",
            metavar="FOLDER",
            help="read FOLDER/<owner_name>/<kind>/<tag>.jsonl",
        )

    command(_aggregate, root, namespace)

    refreshing, analysing = (
        command(run, root, namespace, day) for run in (_refresh, _analyse)
    )
    for dated in (refreshing, analysing):
        dated.add_argument(
            "--start",
            type=date.fromisoformat,
            default=CALENDAR_START,
            help="the first calendar day",
        )
    refreshing.add_argument(
        "--newest-only",
        action="store_true",
        help="count each record once, not each raw row",
    )

    digesting = command(_digest, root, namespace, day)
    digesting.add_argument(
        "--model", type=pkgutil.resolve_name, help="as module:function"
    )
    digesting.add_argument(
        "--per-repo",
        action="store_true",
        help="one digest for each repo, not for the fleet",
    )

    querying = command(_query, data, namespace)
    querying.add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="name",
        help="see the list command",
    )
    querying.add_argument(
        "--start", type=date.fromisoformat, help="the first day to report on"
    )
    querying.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to report as of"
    )
    querying.add_argument("--root", help="keep what the query stores in this folder")
    querying.add_argument(
        "--stored",
        action="store_true",
        help="--data is a root; read what analyse stored there",
    )
    querying.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
