"""A persisted index of the days on which each channel or video has a snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.day_sets import (
    bits_of,
    day_sets,
    listed,
    masks_of,
    with_days_replaced,
    with_neighbours,
)
from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.operators.joins import join_by_day
from reeltally.schemas import DAY, Table
from reeltally.sources.scratch import cached, materialize
from reeltally.sources.stored import StoredTable


class DayIndex:
    """Bitmap index of snapshot days (see `day_sets`), partitioned by period. Only changed periods are rewritten."""

    def __init__(self, spark: SparkSession, folder: str, entity: str) -> None:
        self.entity = entity
        columns = {entity: "string", "period": "date", "days": "bigint"}
        self._stored = StoredTable(
            spark, folder, Table(f"{entity}_days", columns, key=(entity,), day="period")
        )

    def build(self, snapshots: DataFrame) -> None:
        """Build the index from the full snapshot history."""
        self._stored.overwrite_days(day_sets(snapshots, self.entity))

    def update(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Sync the index with `snapshots` for `days`, whether those days were added, replaced or deleted."""
        self._stored.recover()
        periods = self._stored.read(masks_of(days))
        with cached(
            with_days_replaced(
                periods, snapshots.filter(day_partition_filter(days)), self.entity, days
            )
        ) as merged_df:
            if merged_df.filter("days != days_before").count():
                self._stored.replace_days(merged_df)

    def days_after(self, days: Sequence[date]) -> list[date]:
        """Return the distinct dates of the snapshots that directly follow those on `days`."""
        return get_distinct_days(self._neighbours(days), "next_day")

    def history_of(self, history: StoredTable, days: Sequence[date]) -> DataFrame:
        """Read the snapshots on `days` and the preceding ones needed for deltas, without scanning other partitions."""
        previous_keys = self._neighbours(days).select(
            self.entity, F.col("previous_day").alias(DAY)
        )
        lookback_keys = materialize(previous_keys.filter(~day_partition_filter(days)))
        return history.read(days).unionByName(
            join_by_day(history.read, lookback_keys, self.entity, "left_semi")
        )

    def _neighbours(self, days: Sequence[date]) -> DataFrame:
        snapshots = listed(
            self._stored.read(masks_of(days)),
            self.entity,
            F.col("days").bitwiseAND(bits_of(days)),
        )
        return with_neighbours(snapshots, self._stored.read(), self.entity)
