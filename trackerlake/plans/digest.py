"""Generate weekly digests with a language model and store the responses."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.numbers import trunc_div
from trackerlake.operators.hotspots import get_top_hotspots
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.operators.reports import (
    Model,
    build_fleet_report,
    filter_to_report_week,
    build_report_entries,
    summarize,
    with_prompt,
)
from trackerlake.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
    scratch_scope,
)
from trackerlake.session import run_concurrently, get_parallelism
from trackerlake.sources import files
from trackerlake.sources.batches import BatchLog

REPOS_PER_STEP = 10_000


def write_weekly_digest(
    velocity: DataFrame, hotspots: DataFrame, root: str, as_of: date, model: Model
) -> DataFrame:
    """Call ``model`` once for all repos, and overwrite ``<root>/digests/<as_of>.md`` with its response.

    The prompt takes about 100 bytes per repo and exists only in the task that calls the model. Use
    ``write_repo_digests`` if it would exceed the model's context window. Returns the result of
    ``build_report_entries``, which is derived from the tables rather than the prompt.
    """
    spark = velocity.sparkSession
    week_velocity, top_hotspots = run_concurrently(
        spark,
        lambda: materialize(filter_to_report_week(velocity, as_of)),
        lambda: materialize(get_top_hotspots(hotspots)),
    )
    prompt = with_prompt(
        build_fleet_report(week_velocity, top_hotspots.drop("hotspot_rank"), as_of)
    )
    ((digest,),) = summarize(prompt, model).select("digest").collect()
    files.replace_text(spark, f"{root}/digests/{as_of}.md", digest)
    return build_report_entries(week_velocity, top_hotspots)


@scratch_scope()
def write_repo_digests(
    prompts: DataFrame,
    root: str,
    as_of: date,
    model: Model,
    repos_per_step: int = REPOS_PER_STEP,
) -> DataFrame:
    """Store the model's response to each repo's ``prompt`` under ``as_of``, and return that date's digests.

    Repos that already have a digest are skipped. Responses are committed in batches of at most
    ``repos_per_step``, so an interrupted run loses at most one batch.
    """
    spark = prompts.sparkSession
    digest_log = BatchLog(
        spark,
        f"{root}/repo_digests/{as_of}",
        "digest_date date, repo string, digest string",
    )
    pending, pending_count = materialize_and_measure(
        prompts.join(digest_log.read(), "repo", "left_anti").select("repo", "prompt")
    )

    numbering_window = BlockedWindow(
        keys=[],
        order=["repo"],
        block=F.pmod(F.xxhash64("repo"), F.lit(get_parallelism(spark))),
    )
    numbered = numbering_window.running(
        pending.withColumn("place", F.lit(1)), place=F.sum
    )
    staging_path = new_scratch_path(spark)
    batched_prompts = numbered.select(
        *pending.columns, trunc_div(F.col("place") - 1, repos_per_step).alias("step")
    )
    batched_prompts.write.parquet(staging_path, partitionBy="step")

    for step in range(math.ceil(pending_count / repos_per_step)):
        batch = spark.read.schema(pending.schema).parquet(f"{staging_path}/step={step}")
        repartitioned = batch.repartition(
            min(get_parallelism(spark), repos_per_step), "repo"
        ).sortWithinPartitions("repo")
        digest_log.append(
            summarize(repartitioned, model).withColumn("digest_date", F.lit(as_of))
        )
    return digest_log.read()
