"""Channel growth metrics, rankings and comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.functions.measures import days_between, rate
from reeltally.operators.days import get_distinct_days, latest_day, with_day_number
from reeltally.operators.ordinals import rank_descending
from reeltally.operators.series import (
    series_window,
    latest,
    get_latest_snapshots,
    with_deltas,
)
from reeltally.plans.marts.directories import channel_directory
from reeltally.schemas import CHANNEL_COUNTERS, DAY
from reeltally.sources.tables import Tables

MATRIX_WIDTH = 8


def rank_by_subscriber_growth(
    evolution: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Rank channels by subscribers gained since their latest snapshot that is at least `lookback_days` days old."""
    is_baseline = F.col(DAY) <= F.date_sub(latest_day(evolution), lookback_days)
    subscriber_gain = latest("subscribers") - latest("subscribers", is_baseline)
    gains = evolution.groupBy("channel_id").agg(
        days_between(latest(DAY, is_baseline), latest(DAY)).alias("days_covered"),
        subscriber_gain.alias("subscriber_gain"),
        (latest("views") - latest("views", is_baseline)).alias("view_gain"),
        rate(subscriber_gain, latest("subscribers", is_baseline)).alias("growth"),
    )
    return rank_descending(
        gains.filter(F.col("days_covered") > 0),
        ["channel_id"],
        "subscriber_gain",
        "gain_rank",
    )


def compute_rolling_growth(evolution: DataFrame, window_days: int = 7) -> DataFrame:
    """Average daily view and subscriber gains over snapshot intervals ending in the last `window_days` calendar days."""
    rolling_window = series_window("channel_id").rangeBetween(1 - window_days, 0)
    days_covered = F.sum("days_delta").over(rolling_window)
    return with_deltas(evolution, ["channel_id"], ["views", "subscribers"]).select(
        "channel_id",
        DAY,
        F.coalesce(days_covered, F.lit(0)).alias("days_covered"),
        (F.sum("views_delta").over(rolling_window) / days_covered).alias(
            "views_per_day"
        ),
        (F.sum("subscribers_delta").over(rolling_window) / days_covered).alias(
            "subscribers_per_day"
        ),
    )


def compute_changes_on_date_grid(evolution: DataFrame) -> DataFrame:
    """Compute each channel's net and relative counter changes for every date on which any channel has a snapshot.

    Net change requires snapshots on two consecutive grid dates. Relative change forward-fills the last known value.
    Each snapshot is exploded into the grid dates up to the next snapshot, avoiding a cross join of channels and dates.
    """
    date_grid = get_distinct_days(evolution)
    window = series_window("channel_id")
    snapshot_idx = F.col("day_nr")
    prev_idx = F.col("day_nr_before")
    grid_idx = F.col("cell_nr")
    start_idx = F.when(prev_idx.isNull(), 0).otherwise(snapshot_idx)
    grid_rows = (
        with_day_number(evolution, date_grid, "day_nr")
        .withColumns(
            {
                f"{name}_before": F.lag(name).over(window)
                for name in ["day_nr", *CHANNEL_COUNTERS]
            }
        )
        .withColumn(
            "last_cell", F.lead(snapshot_idx, default=len(date_grid)).over(window) - 1
        )
        .withColumn("cell_nr", F.explode(F.sequence(start_idx, "last_cell")))
    )

    def build_change_struct(counter: str) -> Column:
        current = F.col(counter)
        previous = F.col(f"{counter}_before")
        baseline = F.when(grid_idx == snapshot_idx, previous).when(
            grid_idx > snapshot_idx, current
        )
        return F.struct(
            F.lit(CHANNEL_COUNTERS[counter]).alias("attribute"),
            F.when(
                (grid_idx == snapshot_idx) & (prev_idx == snapshot_idx - 1),
                current - previous,
            ).alias("net_diff"),
            (F.try_divide(current, baseline) - 1).alias("perc_change"),
        )

    grid_date = array_literal(date_grid, "date")[grid_idx].alias(DAY)
    return grid_rows.select(
        "channel_id",
        grid_date,
        F.inline(F.array(*map(build_change_struct, CHANNEL_COUNTERS))),
    )


def get_top_channels(evolution: DataFrame, metric: str, top_n: int) -> list[str]:
    """Return the ids of the `top_n` channels by `metric` in each channel's latest snapshot, highest first."""
    ranked = (
        get_latest_snapshots(evolution, "channel_id")
        .orderBy(F.desc(metric), "channel_id")
        .select("channel_id")
    )
    return [row.channel_id for row in ranked.take(top_n)]


def build_metric_matrix(
    evolution: DataFrame, metric: str, channel_ids: Sequence[str | None]
) -> DataFrame:
    """Pivot `metric` to one row per day and one column per listed channel: `channel_0`, `channel_1` and so on."""
    pivot_columns = (
        F.max(F.when(F.col("channel_id") == channel_id, F.col(metric))).alias(
            f"channel_{position}"
        )
        for position, channel_id in enumerate(channel_ids)
    )
    return evolution.groupBy(DAY).agg(*pivot_columns)


def channel_growth_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by subscribers gained over the last four weeks."""
    tables = Tables(spark, folder)
    ranked = rank_by_subscriber_growth(tables.channel_evolution)
    enriched = ranked.join(
        channel_directory(tables.channel_details), "channel_id", "left"
    )
    return enriched.select(
        "channel_id",
        "channel_name",
        "days_covered",
        "subscriber_gain",
        "view_gain",
        "growth",
        "gain_rank",
    )


def channel_rolling_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's 7-day rolling growth, which smooths out snapshot gaps and stale counters."""
    return compute_rolling_growth(Tables(spark, folder).channel_evolution)


def channel_net_and_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net and relative change of each channel's counters on a shared date grid."""
    return compute_changes_on_date_grid(Tables(spark, folder).channel_evolution)


def metric_by_channel_matrix(
    spark: SparkSession,
    folder: str,
    metric: str = "subscribers",
    channel_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return a day-by-channel matrix of `metric`, defaulting to the top eight channels by that metric."""
    evolution = Tables(spark, folder).channel_evolution
    if channel_ids:
        return build_metric_matrix(evolution, metric, channel_ids)
    top_ids = get_top_channels(evolution, metric, MATRIX_WIDTH)
    return build_metric_matrix(
        evolution, metric, top_ids + [None] * (MATRIX_WIDTH - len(top_ids))
    )
