"""Run a corpus job on a directory of tables and write the result as Parquet.

python -m trackerlake.llm near_duplicates DATA_DIR OUTPUT
python -m trackerlake.llm exact_duplicates DATA_DIR OUTPUT --index-dir INDEX
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackerlake.llm import queries
from trackerlake.scratch import scratch_scope
from trackerlake.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.main_texts,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.exact_duplicates,
    queries.texts_without_boilerplate,
    queries.near_duplicates,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.chat_examples,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job that ``arguments`` name. An output folder that exists already is refused, not replaced."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    with scratch_scope():
        job(spark or build_session(), **options).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m trackerlake.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        if job is queries.exact_duplicates:
            subparser.add_argument(
                "--index-dir",
                help="the digest index of earlier deliveries, made if it is missing",
            )
    return parser
