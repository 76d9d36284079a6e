"""Dashboard filter options and helpers for applying user selections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.operators.ordinals import with_row_number_single_partition
from reeltally.operators.reshape import union_by_name
from reeltally.schemas import ACTUALS, CHANNEL_COUNTERS, DAY, EVOLUTION
from reeltally.sources.tables import Tables

ALL = "All"

# Chart display labels, keyed by column name.
DISPLAY_LABELS = {
    "channel_name": "📺",
    "views": "👀",
    "subscribers": "📈",
    "video_nr": "🎥",
    "view_count": "👀",
    "like_count": "👍",
    "comment_count": "💬",
    "video_age": "Days⌛",
}


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values. If `day` is None, the video charts show the latest day."""

    day: date | None = None
    channels: Sequence[str] = (ALL,)
    metric: str = "subscribers"
    analysis_type: str = ACTUALS

    def __post_init__(self) -> None:
        if self.metric not in CHANNEL_COUNTERS.values() or self.analysis_type not in (
            ACTUALS,
            EVOLUTION,
        ):
            raise ValueError(
                f"there is no chart of {self.metric!r} as {self.analysis_type!r}"
            )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the saved selections schema and a `selection_id` of 0."""
        return spark.range(0, 1, 1, 1).select(
            F.col("id").alias("selection_id"),
            F.lit(self.day).cast("date").alias("selected_day"),
            F.lit(self.metric).alias("metric"),
            F.lit(self.analysis_type).alias("analysis_type"),
            array_literal(self.channels, "string").alias("channel_names"),
        )


def resolve_selections(tables: Tables, **filters: object) -> DataFrame:
    """Return a single selection built from `filters`, or the saved selections if all values are None."""
    overrides = {name: value for name, value in filters.items() if value is not None}
    return (
        Selection(**overrides).as_table(tables.spark)
        if overrides
        else tables.dashboard_selections
    )


def is_channel_selected(selected_names: Column | Sequence[str]) -> Column:
    """Return a predicate that tests the row's `channel_name` against `selected_names`.

    `All` anywhere in the list matches every channel, including those with a null name. An empty list matches none.
    """
    channel_name = F.col("channel_name")
    if isinstance(selected_names, Column):
        return F.array_contains(selected_names, ALL) | F.array_contains(
            selected_names, channel_name
        )
    return (
        F.lit(True)
        if ALL in selected_names
        else channel_name.isin(list(selected_names))
    )


def join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each row once per selection that matches its `channel_name`, adding the `selection_id`.

    Each row uses both its channel name and `All` as join keys, allowing an equi-join instead of a cross join.
    """
    names = F.col("channel_names")
    join_keys = F.when(F.array_contains(names, ALL), F.array(F.lit(ALL))).otherwise(
        F.array_distinct(names)
    )
    keyed_selections = selections.select(
        "selection_id", F.explode(join_keys).alias("choice")
    )
    keyed_rows = df.withColumn(
        "choice", F.explode(F.array_distinct(F.array("channel_name", F.lit(ALL))))
    )
    return keyed_rows.join(keyed_selections, "choice").select(
        "selection_id", *df.columns
    )


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename the columns that have a display label."""
    return df.withColumnsRenamed(DISPLAY_LABELS)


def distinct_extraction_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with video facts, ranked newest first. The dashboard defaults to the latest day."""
    daily_counts = (
        Tables(spark, folder)
        .video_variables.groupBy(DAY)
        .agg(F.count("*").alias("videos"))
    )
    ranked = with_row_number_single_partition(
        daily_counts, [DAY], "day_rank", descending=True
    )
    return ranked.select(
        DAY, "day_rank", (F.col("day_rank") == 1).alias("is_latest"), "videos"
    )


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct channel and video ids with history, and the channel names available on the dashboard."""
    tables = Tables(spark, folder)
    channels = tables.channel_evolution.select("channel_id").distinct()
    names = (
        tables.channel_details.join(channels, "channel_id", "left_semi")
        .select("channel_name")
        .dropna()
        .distinct()
    )
    videos = tables.video_variables.select("video_id").distinct()
    dfs_by_kind = {"channel_id": channels, "channel_name": names, "video_id": videos}
    return union_by_name(
        df.select(F.lit(kind).alias("kind"), F.col(kind).alias("entity"))
        for kind, df in dfs_by_kind.items()
    )
