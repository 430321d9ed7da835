"""Build JSON reports, render them into prompts and generate digests with a language model."""

from collections.abc import Callable
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerlake.functions.json_values import to_json_text
from trackerlake.functions.times import midnight, get_week_start
from trackerlake.operators.hotspots import TOP_HOTSPOTS, get_top_hotspots
from trackerlake.operators.joins import union_by_name

Model = Callable[[str], str]

# Digest prompt; %s is replaced with the JSON report.
PROMPT_TEMPLATE = """You are an EM assistant.
Return a 3-5 sentence summary + 3 risks + 3 priorities.
JSON data:
%s
"""


def get_report_week_start(as_of: date) -> date:
    """Return the Monday of the report week, which is the week containing the day before ``as_of``."""
    return get_week_start(as_of - timedelta(1))


def filter_to_report_week(velocity: DataFrame, as_of: date) -> DataFrame:
    """Filter to rows for the report week. ``week_start`` may be a date or a timestamp column."""
    week_start = get_report_week_start(as_of)
    is_date = dict(velocity.dtypes)["week_start"] == "date"
    return velocity.where(
        F.col("week_start") == (F.lit(week_start) if is_date else midnight(week_start))
    )


def build_fleet_report(
    velocity: DataFrame, hotspots: DataFrame, as_of: date, top: int = TOP_HOTSPOTS
) -> DataFrame:
    """Build a single ``json_report`` with the report week's velocity and the top hotspots across all repos.

    ``velocity`` can be any table with a ``week_start`` column. All columns of both inputs are included.
    A report is produced even if the inputs are empty.
    """
    entries = union_by_name(
        filter_to_report_week(velocity, as_of).select(_velocity_entry(velocity)),
        get_top_hotspots(hotspots, top).select(_hotspot_entry(hotspots)),
    )
    return entries.agg(_json_report())


def build_repo_reports(
    velocity: DataFrame, hotspots: DataFrame, as_of: date, top: int = TOP_HOTSPOTS
) -> DataFrame:
    """Build one ``json_report`` per non-null repo, with its velocity row and its ``top`` hotspots."""
    entries = union_by_name(
        filter_to_report_week(velocity, as_of).select(
            "repo", _velocity_entry(velocity)
        ),
        get_top_hotspots(hotspots, top, per="repo").select(
            "repo", _hotspot_entry(hotspots)
        ),
    )
    return entries.where(F.col("repo").isNotNull()).groupBy("repo").agg(_json_report())


def build_report_entries(
    weekly_velocity: DataFrame, top_hotspots: DataFrame
) -> DataFrame:
    """Union the rows of a fleet report, tagged by ``section``. The other section's columns are null."""
    sections = {"weekly_velocity": weekly_velocity, "bug_hotspots": top_hotspots}
    return union_by_name(
        *(df.withColumn("section", F.lit(name)) for name, df in sections.items())
    )


def with_prompt(reports: DataFrame) -> DataFrame:
    """Add a ``prompt`` requesting a summary, risks and priorities for each ``json_report``."""
    return reports.withColumn("prompt", F.format_string(PROMPT_TEMPLATE, "json_report"))


def summarize(prompts: DataFrame, model: Model) -> DataFrame:
    """Add a ``digest`` by calling ``model`` on each ``prompt``. The model runs on the executors.

    Every action on the result calls the model again, so write it once and read it back.
    """

    @F.pandas_udf("string")
    def generate_digest(batch: pd.Series) -> pd.Series:
        return batch.map(model)

    return prompts.withColumn("digest", generate_digest.asNondeterministic()("prompt"))


def make_echo_model(heading: str = "# Digest") -> Model:
    """Create a stub model for offline runs that returns a heading followed by the full prompt."""
    return lambda prompt: f"{heading}\n{prompt}"


def make_prompt_length_model() -> Model:
    """Create a stub model for fleet-wide offline runs that reports only the prompt length."""
    return (
        lambda prompt: f"# Digest\nNo model was given to answer the prompt of {len(prompt)} characters.\n"
    )


def _velocity_entry(velocity: DataFrame) -> Column:
    return F.struct(*velocity.columns).alias("velocity")


def _hotspot_entry(hotspots: DataFrame) -> Column:
    return F.struct("hotspot_rank", F.struct(*hotspots.columns).alias("row")).alias(
        "hotspot"
    )


def _json_report() -> Column:
    sections = {
        "weekly_velocity": F.sort_array(F.collect_list("velocity")),
        "bug_hotspots": F.sort_array(F.collect_list("hotspot"))["row"],
    }
    nullable_sections = (
        F.when(F.size(entries) > 0, entries).alias(name)
        for name, entries in sections.items()
    )
    return to_json_text(F.struct(*nullable_sections)).alias("json_report")
