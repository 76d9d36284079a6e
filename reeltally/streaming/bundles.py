"""Streaming jobs for incoming bundles. Deduplication keeps the first row to arrive per key, however late it is."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.operators.picks import first_by
from reeltally.operators.reshape import union_by_name
from reeltally.operators.series import delta_of, with_deltas
from reeltally.plans.loading.bulk import Load
from reeltally.plans.loading.rules import (
    ARRIVAL_ORDER,
    get_first_versions,
    get_new_rows,
    filter_valid_lines,
)
from reeltally.plans.marts.directories import channel_directory
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    BUNDLE_CHANNELS,
    BUNDLE_VIDEOS,
    CHANNEL_COUNTERS,
    CHANNEL_DETAILS,
    CHANNEL_EVOLUTION,
    CHANNEL_TABLES,
    DAY,
    FACT_TABLES,
    VIDEO_COUNTERS,
    VIDEO_STATICS,
    VIDEO_TABLES,
    VIDEO_VARIABLES,
    Table,
)
from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.bundles import split_lines
from reeltally.sources.day_index import DayIndex
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import workbench
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import read_table
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.job import StreamJob

NEW_VIDEOS = Table(
    "new_videos",
    {"video_id": "string", **VIDEO_STATICS.columns, "snapshot_day": "date"},
    key=("video_id",),
)
CHANNEL_HISTORY = replace(CHANNEL_EVOLUTION, name="channel_history")
CHANNEL_DELTAS = Table(
    "channel_deltas",
    {
        "channel_id": "string",
        DAY: "date",
        **dict.fromkeys(["days_delta", *map(delta_of, CHANNEL_COUNTERS)], "bigint"),
    },
    key=CHANNEL_EVOLUTION.key,
    day=DAY,
)
COUNTED_VIDEOS = Table(
    "counted_videos",
    {**VIDEO_VARIABLES.columns, "channel_id": "string"},
    key=VIDEO_VARIABLES.key,
    day=DAY,
)
CHANNEL_TOTALS = Table(
    "channel_totals",
    {
        "channel_id": "string",
        DAY: "date",
        **dict.fromkeys(["videos", *VIDEO_COUNTERS], "bigint"),
    },
    key=CHANNEL_EVOLUTION.key,
    day=DAY,
)

# The warehouse tables that each type of bundle row is loaded into.
TARGET_TABLES_BY_BUNDLE = {BUNDLE_CHANNELS: CHANNEL_TABLES, BUNDLE_VIDEOS: VIDEO_TABLES}


class BundleIngestJob(StreamJob):
    """Loads one type of bundle row into its dimension and fact tables, using the bulk load rules."""

    def __init__(
        self, source: Table, warehouse: Warehouse, quarantine: Quarantine
    ) -> None:
        self.inputs = [source]
        self.described, self.facts = TARGET_TABLES_BY_BUNDLE[source]
        self.warehouse = warehouse
        self.quarantine = quarantine

    def absorb(self, batch_df: DataFrame) -> None:
        candidates = split_lines(batch_df, [self.described, self.facts])
        Load(candidates, self.warehouse, by_arrival=True).run(self.quarantine)


class NewVideosJob(StreamJob):
    """Emits one row, with cleaned text, for each video that is not in `known`."""

    inputs = (BUNDLE_VIDEOS.without(DAY, *VIDEO_COUNTERS),)

    def __init__(self, spark: SparkSession, output: str, known: DataFrame) -> None:
        self.announced = StoredTable(spark, output, NEW_VIDEOS)
        self.known = known

    def absorb(self, batch_df: DataFrame) -> None:
        existing_df = union_by_name([self.known, self.announced.read()])
        self.announced.append(
            get_new_rows(batch_df, existing_df, VIDEO_STATICS, by_arrival=True)
        )


class ChannelDeltasJob(StreamJob):
    """Maintains deltas between channel snapshots. A late snapshot also updates the next snapshot's delta."""

    inputs = (BUNDLE_CHANNELS.without(*CHANNEL_DETAILS.values),)

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.history = StoredTable(spark, output, CHANNEL_HISTORY)
        self.deltas = StoredTable(spark, output, CHANNEL_DELTAS)
        self.index = DayIndex(spark, f"{output}/_index", "channel_id")

    def begin_with(self, snapshots_df: DataFrame) -> None:
        """Bootstrap state from existing snapshots before the first batch, unless an earlier run already did."""
        spark = self.history.spark
        marker_path = f"{self.history.path}/_BEGUN"
        if not files.exists(spark, marker_path):
            initial_dfs = {
                self.history: snapshots_df,
                self.deltas: _compute_channel_deltas(snapshots_df),
            }
            writes = (
                partial(table.overwrite_days, df) for table, df in initial_dfs.items()
            )
            run_concurrently(spark, [*writes, partial(self.index.build, snapshots_df)])
            files.touch(spark, marker_path)

    def absorb(self, batch_df: DataFrame) -> None:
        days = get_distinct_days(batch_df)
        if not days:
            return
        self.history.append_unseen(
            get_first_versions(batch_df, CHANNEL_EVOLUTION, by_arrival=True), days
        )
        self.index.update(self.history.read(days), days)
        affected_days = sorted({*days, *self.index.days_after(days)})
        with workbench(self.history.spark):
            deltas_df = _compute_channel_deltas(
                self.index.history_of(self.history, affected_days)
            )
            self.deltas.overwrite_days(
                deltas_df.filter(day_partition_filter(affected_days))
            )


class ChannelTotalsJob(StreamJob):
    """Maintains daily video totals per channel, deduplicating redelivered rows."""

    inputs = (BUNDLE_VIDEOS.without(*VIDEO_STATICS.values),)

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.counted = StoredTable(spark, output, COUNTED_VIDEOS)
        self.totals = StoredTable(spark, output, CHANNEL_TOTALS)

    def prepare(self, df: DataFrame) -> DataFrame:
        has_valid_channel_id = (
            F.length("channel_id") <= CHANNEL_DETAILS.limits["channel_id"]
        )
        return (
            filter_valid_lines(df, VIDEO_VARIABLES)
            .filter(has_valid_channel_id)
            .select(*ARRIVAL_ORDER, *COUNTED_VIDEOS.columns)
        )

    def absorb(self, batch_df: DataFrame) -> None:
        days = get_distinct_days(batch_df)
        self.counted.append_unseen(
            first_by(batch_df, COUNTED_VIDEOS.key, ARRIVAL_ORDER), days
        )
        sums = (F.sum(counter).alias(counter) for counter in VIDEO_COUNTERS)
        by_channel_day = self.counted.read(days).groupBy(*CHANNEL_TOTALS.key)
        self.totals.overwrite_days(
            by_channel_day.agg(F.count("*").alias("videos"), *sums)
        )

    def read(self, details_df: DataFrame) -> DataFrame:
        """Join the totals to channel names at read time, so late-arriving details apply to all of a channel's days."""
        enriched_df = self.totals.read().join(
            channel_directory(details_df), "channel_id", "left"
        )
        return enriched_df.select(
            *CHANNEL_TOTALS.key, "channel_name", *CHANNEL_TOTALS.values
        )


def _compute_channel_deltas(snapshots_df: DataFrame) -> DataFrame:
    return with_deltas(snapshots_df, ["channel_id"], CHANNEL_COUNTERS)


def incremental_snapshot_ingest(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the bundles into a copy of the warehouse, and return the union of both fact tables."""
    sandbox = Sandbox(spark)
    warehouse = sandbox.copy_warehouse(folder)
    jobs = [
        BundleIngestJob(source, warehouse, sandbox.quarantine)
        for source in TARGET_TABLES_BY_BUNDLE
    ]
    run_concurrently(
        spark, (partial(job.replay, spark, folder, deliveries) for job in jobs)
    )
    return union_by_name(
        warehouse[table]
        .read()
        .select(F.lit(table.name), *table.key, *table.values)
        .toDF("table_name", "entity_id", DAY, "counter_1", "counter_2", "counter_3")
        for table in FACT_TABLES
    )


def stream_new_videos(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the bundles, and return all newly detected videos."""
    job = NewVideosJob(
        spark, Sandbox(spark).path, known=read_table(spark, folder, VIDEO_STATICS)
    )
    job.replay(spark, folder, deliveries)
    return job.announced.read()


def stream_channel_deltas(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the bundles on top of the stored channel history, and return the deltas between consecutive snapshots."""
    job = ChannelDeltasJob(spark, Sandbox(spark).path)
    job.begin_with(read_table(spark, folder, CHANNEL_EVOLUTION))
    job.replay(spark, folder, deliveries)
    return job.deltas.read()


def stream_channel_daily_totals(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the bundles, and return the video count and counter totals per channel and day."""
    job = ChannelTotalsJob(spark, Sandbox(spark).path)
    job.replay(spark, folder, deliveries)
    return job.read(read_table(spark, folder, CHANNEL_DETAILS))
