"""Operations on snapshot time series, which have at most one row per entity and `extraction_day`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.functions.measures import days_between
from reeltally.schemas import DAY


def series_window(*series_cols: str, day: str = DAY) -> WindowSpec:
    """Return a window partitioned by series and ordered oldest first. `rangeBetween` offsets are calendar days."""
    return Window.partitionBy(*series_cols).orderBy(F.unix_date(day))


def delta_of(counter: str) -> str:
    """Return a counter's delta column name: `views_delta` for `views`, `like_delta` for `like_count`."""
    return f"{counter.removesuffix('_count')}_delta"


def with_deltas(
    snapshots_df: DataFrame, series_cols: Sequence[str], counters: Iterable[str]
) -> DataFrame:
    """Add `days_delta` and each counter's delta since the previous snapshot, regardless of the gap between them.

    Deltas are not normalized per day and may be negative. All are null for the first snapshot of a series.
    """
    window = series_window(*series_cols)
    deltas = {
        delta_of(counter): F.col(counter) - F.lag(counter).over(window)
        for counter in counters
    }
    return snapshots_df.withColumns(
        {"days_delta": days_between(F.lag(DAY).over(window), DAY), **deltas}
    )


def daily_view_gains(
    snapshots_df: DataFrame, series_cols: Sequence[str] = ("video_id",)
) -> DataFrame:
    """Return video snapshots that have a previous-day snapshot, with the day-over-day view delta as `view_gain`."""
    deltas_df = with_deltas(snapshots_df, series_cols, ["view_count"])
    return (
        deltas_df.filter(F.col("days_delta") == 1)
        .drop("days_delta")
        .withColumnRenamed("view_delta", "view_gain")
    )


def latest(column: Column | str, condition: Column | None = None) -> Column:
    """Aggregate a series to its latest value of `column`, considering only snapshots that meet `condition` if given."""
    return F.max_by(
        column, F.col(DAY) if condition is None else F.when(condition, F.col(DAY))
    )


def get_latest_snapshots(snapshots_df: DataFrame, entity_col: str) -> DataFrame:
    """Return the latest snapshot for each entity."""
    return snapshots_df.groupBy(entity_col).agg(
        *(
            latest(name).alias(name)
            for name in snapshots_df.columns
            if name != entity_col
        )
    )
