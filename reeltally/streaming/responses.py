"""Streaming jobs for responses from a running extraction. Responses may be late, duplicated or out of order.

Writes are append-only, apart from occasional compaction. Call `read` to get a job's result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days
from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import last_by
from reeltally.operators.reshape import union_by_name
from reeltally.plans.extraction.playlists import page_entries
from reeltally.plans.extraction.responses import (
    has_empty_items,
    has_items,
    parse_responses,
    unusable_because,
    with_reason,
)
from reeltally.plans.extraction.videos import flatten_videos
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    DAY,
    PLAYLIST_PAGES,
    VIDEO_COUNTERS,
    VIDEO_RESPONSES,
    VIDEO_VARIABLES,
    Table,
)
from reeltally.sources.merged import MergeOnReadTable
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.stored import StoredTable
from reeltally.streaming.job import StreamJob

HEALTH_WINDOW = "15 minutes"
_STATUSES = ("with_items", "without_items", "failed")

LIVE_SNAPSHOTS = Table(
    "live_snapshots",
    {**VIDEO_VARIABLES.columns, "fetched_at": "timestamp_ntz", "response_id": "bigint"},
    key=VIDEO_VARIABLES.key,
    day=DAY,
)
# `minute` stores `window_start` as an integer so that Parquet predicate pushdown can skip other windows.
SEEN_RESPONSES = Table(
    "seen_responses",
    {
        "fetch_day": "date",
        "minute": "bigint",
        "window_start": "timestamp_ntz",
        "response_id": "bigint",
        "status": "string",
    },
    key=("minute", "response_id"),
    day="fetch_day",
)
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "fetch_day": "date",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(["responses", *_STATUSES], "bigint"),
        "failure_rate": "double",
    },
    key=("window_start",),
    day="fetch_day",
)
# When a video was first listed in a playlist or, if `playlist_id` is null, when its details were first fetched.
VIDEO_OBSERVATIONS = Table(
    "sightings",
    {
        "run_day": "date",
        "video_id": "string",
        "playlist_id": "string",
        "fetched_at": "timestamp_ntz",
    },
    key=("run_day", "video_id", "playlist_id"),
    day="run_day",
)


class LiveSnapshotsJob(StreamJob):
    """Maintains the latest counters per video and run day. An older fetch never overwrites a newer one."""

    inputs = (VIDEO_RESPONSES,)
    caches_batches = True

    def __init__(
        self, spark: SparkSession, output: str, quarantine: Quarantine
    ) -> None:
        keep_latest = partial(
            last_by, key=LIVE_SNAPSHOTS.key, order=["fetched_at", "response_id"]
        )
        self.snapshots = MergeOnReadTable(
            StoredTable(spark, output, LIVE_SNAPSHOTS), keep_latest
        )
        self.quarantine = quarantine

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        flagged_df = with_reason(
            flatten_videos(responses_df),
            unusable_because(["video_id", *VIDEO_COUNTERS]),
        )
        snapshots_df = flagged_df.withColumn(DAY, F.col("run_day"))
        return snapshots_df.select(
            *LIVE_SNAPSHOTS.columns, "run_day", "item_nr", "reason", "body"
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.quarantine.add_responses(VIDEO_RESPONSES, batch_df)
        valid_df = batch_df.filter(F.isnull("reason")).select(*LIVE_SNAPSHOTS.columns)
        self.snapshots.add(valid_df, get_distinct_days(valid_df))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the latest valid counters per video and run day, optionally filtered to `days`."""
        return self.snapshots.read(days).drop("response_id")


class FetchHealthJob(StreamJob):
    """Counts distinct successful, empty and failed video responses per 15-minute window."""

    inputs = (VIDEO_RESPONSES,)
    caches_batches = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.seen = StoredTable(spark, output, SEEN_RESPONSES)
        # A window's response count never decreases, so the row with the highest count is the latest.
        keep_highest_count = partial(last_by, key=FETCH_HEALTH.key, order=["responses"])
        self.health = MergeOnReadTable(
            StoredTable(spark, output, FETCH_HEALTH), keep_highest_count
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        status = (
            F.when(has_items(), "with_items")
            .when(has_empty_items(), "without_items")
            .otherwise("failed")
        )
        window_start = F.window("fetched_at", HEALTH_WINDOW).start
        classified_df = parse_responses(responses_df).select(
            "response_id", status.alias("status"), window_start.alias("window_start")
        )
        epoch_minute = F.expr(
            "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01', window_start)"
        )
        return classified_df.withColumns(
            {"fetch_day": F.col("window_start").cast("date"), "minute": epoch_minute}
        )

    def absorb(self, batch_df: DataFrame) -> None:
        day_by_window = dict(
            batch_df.select("minute", "fetch_day").distinct().collect()
        )
        days = set(day_by_window.values())

        def read_affected_windows() -> DataFrame:
            return self.seen.read(days).filter(
                F.col("minute").isin(list(day_by_window))
            )

        self.seen.append(
            batch_df.distinct().join(
                read_affected_windows(), list(SEEN_RESPONSES.key), "left_anti"
            )
        )
        status_counts = (
            F.count_if(F.col("status") == status).alias(status) for status in _STATUSES
        )
        by_window = read_affected_windows().groupBy("fetch_day", "window_start")
        counts_df = by_window.agg(F.count("*").alias("responses"), *status_counts)
        self.health.add(
            counts_df.withColumn("failure_rate", F.col("failed") / F.col("responses")),
            days,
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the response counts and failure rate per window, optionally filtered to `days`."""
        return self.health.read(days).drop("fetch_day")


class ListingMatchJob(StreamJob):
    """Joins playlist listings to video details in any arrival order. Unmatched videos have a null `detailed_at`."""

    inputs = (PLAYLIST_PAGES, VIDEO_RESPONSES)
    caches_batches = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.sightings = MergeOnReadTable(
            StoredTable(spark, output, VIDEO_OBSERVATIONS), _get_earliest_observations
        )

    def prepare(self, pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        listings_df = (
            page_entries(pages_df)
            .dropna(subset="video_id")
            .select(*VIDEO_OBSERVATIONS.columns)
        )
        details_df = (
            parse_responses(responses_df)
            .filter(has_items())
            .select("run_day", "video_id", "fetched_at")
        )
        return union_by_name([listings_df, details_df])

    def absorb(self, batch_df: DataFrame) -> None:
        self.sightings.add(batch_df, get_distinct_days(batch_df, "run_day"))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each video's first playlist listing and fetch times per run day, optionally filtered to `days`."""
        observations_df = self.sightings.read(days)
        join_keys = ["run_day", "video_id"]
        listings_df = observations_df.filter(
            F.isnotnull("playlist_id")
        ).withColumnRenamed("fetched_at", "listed_at")
        details_df = observations_df.filter(F.isnull("playlist_id")).select(
            *join_keys, F.col("fetched_at").alias("detailed_at")
        )
        joined_df = join_skewed(listings_df, details_df, join_keys, "left")
        return joined_df.select(
            "run_day", "playlist_id", "video_id", "listed_at", "detailed_at"
        )


def _get_earliest_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*VIDEO_OBSERVATIONS.key).agg(
        F.min("fetched_at").alias("fetched_at")
    )


def stream_video_snapshots(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the video responses, and return the latest valid counters per video and run day."""
    sandbox = Sandbox(spark)
    job = LiveSnapshotsJob(spark, sandbox.path, sandbox.quarantine)
    job.replay(spark, folder, deliveries)
    return job.read()


def stream_fetch_health(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream the video responses, and return the status counts and failure rate per 15-minute window."""
    job = FetchHealthJob(spark, Sandbox(spark).path)
    job.replay(spark, folder, deliveries)
    return job.read()


def stream_listing_detail_match(
    spark: SparkSession, folder: str, deliveries: int = 2
) -> DataFrame:
    """Stream playlist pages and video responses, and return the listing and fetch times of each listed video."""
    job = ListingMatchJob(spark, Sandbox(spark).path)
    job.replay(spark, folder, deliveries)
    return job.read()
