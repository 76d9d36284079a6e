"""Datasets for the channel charts. Channels are displayed by name, and names are not necessarily unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import age_days
from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import to_long
from reeltally.operators.series import delta_of, with_deltas
from reeltally.plans.dashboard.choices import (
    ALL,
    resolve_selections,
    is_channel_selected,
    join_selections,
    with_display_labels,
)
from reeltally.plans.marts.channels import channel_mart, channel_steps
from reeltally.plans.marts.directories import channel_directory
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import CHANNEL_COUNTERS, CHANNEL_DIRECTORY, CHANNEL_MART, DAY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

# Padding added to the maximum value on each bubble chart axis.
AXIS_MARGINS = {"views": 5_000_000, "subscribers": 50_000}


def with_channel_names(mart: DataFrame, directory: DataFrame) -> DataFrame:
    """Replace ids with names in the long-format channel mart and add the age in days. Unmatched rows are kept."""
    enriched = mart.join(directory, "channel_id", "left").withColumn(
        "age_days", age_days()
    )
    return enriched.select(
        DAY,
        "channel_name",
        "created_on",
        "age_days",
        "attribute",
        "analysis_type",
        "metric_value",
    )


def build_line_chart_points(
    enriched_mart: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return the value or delta of each selection's counter (`attribute`) per selected channel and snapshot."""
    filters = selections.filter(
        F.col("metric").isin(*CHANNEL_COUNTERS.values())
    ).withColumnRenamed("metric", "attribute")
    points = enriched_mart.join(filters, ["attribute", "analysis_type"]).filter(
        is_channel_selected(F.col("channel_names"))
    )
    return points.select(
        "selection_id", DAY, "channel_name", "attribute", "metric_value"
    )


def build_bubble_chart(
    evolution: DataFrame, directory: DataFrame, channels: Sequence[str] = (ALL,)
) -> DataFrame:
    """Average counters per day and selected channel name, with axis limits that stay fixed across animation frames."""
    bubbles = _aggregate_bubble_metrics(
        evolution, directory.filter(is_channel_selected(channels))
    )
    with_limits = bubbles.withColumn(
        "limits", bubbles.agg(F.struct(*_axis_limits())).scalar()
    )
    return with_limits.select(*bubbles.columns, "limits.*")


def build_bubble_charts(
    evolution: DataFrame, directory: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build the same data as `build_bubble_chart` for every selection, with axis limits computed per selection."""
    bubbles = join_selections(
        materialize(_aggregate_bubble_metrics(evolution, directory)), selections
    )
    return join_skewed(
        bubbles, bubbles.groupBy("selection_id").agg(*_axis_limits()), ["selection_id"]
    )


def _aggregate_bubble_metrics(evolution: DataFrame, directory: DataFrame) -> DataFrame:
    enriched = evolution.join(directory.dropna(subset="channel_name"), "channel_id")
    means = enriched.groupBy(DAY, "channel_name").agg(
        *(F.avg(counter).alias(counter) for counter in CHANNEL_COUNTERS)
    )
    return means.select(
        F.col(DAY).cast("string").alias("status_at"), "channel_name", *CHANNEL_COUNTERS
    )


def _axis_limits() -> list[Column]:
    return [
        (F.max(axis) + margin).alias(f"{axis}_axis_max")
        for axis, margin in AXIS_MARGINS.items()
    ]


def channel_name_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the channel mart and directory to a sandbox, then read them back as the dashboard's channel data."""
    tables = Tables(spark, folder)
    marts = Sandbox(spark).marts
    deltas = channel_steps(tables.channel_evolution, tables.channel_details)
    marts.publish(
        {
            CHANNEL_MART: channel_mart(deltas),
            CHANNEL_DIRECTORY: channel_directory(tables.channel_details),
        }
    )
    return with_channel_names(marts.read(CHANNEL_MART), marts.read(CHANNEL_DIRECTORY))


def channel_metric_series(
    spark: SparkSession,
    folder: str,
    metric: str | None = None,
    analysis_type: str | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Return line chart data for the given filters, or for every saved selection if none are given."""
    tables = Tables(spark, folder)
    deltas = with_deltas(tables.channel_evolution, ["channel_id"], CHANNEL_COUNTERS)
    enriched = deltas.join(
        channel_directory(tables.channel_details), "channel_id", "left"
    )
    delta_columns = {
        delta_of(counter): attribute for counter, attribute in CHANNEL_COUNTERS.items()
    }
    selections = resolve_selections(
        tables, metric=metric, analysis_type=analysis_type, channels=channels
    )
    return build_line_chart_points(
        to_long(enriched, [DAY, "channel_name"], CHANNEL_COUNTERS, delta_columns),
        selections,
    ).drop("attribute")


def channel_metrics_pivot(
    spark: SparkSession,
    folder: str,
    channels: Sequence[str] = (ALL,),
    labels: bool = False,
) -> DataFrame:
    """Return channel bubble chart data: views, subscribers and video count per day and channel name."""
    tables = Tables(spark, folder)
    bubbles = build_bubble_chart(
        tables.channel_evolution, channel_directory(tables.channel_details), channels
    )
    return with_display_labels(bubbles) if labels else bubbles
