"""Extraction completeness reports: bad responses, and listed videos whose details were never fetched."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import union_by_name
from reeltally.plans.extraction.playlists import LISTING, page_entries
from reeltally.plans.extraction.responses import (
    error_code,
    has_empty_items,
    has_items,
    parse_responses,
)
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import CHANNEL_RESPONSES, PLAYLIST_PAGES, VIDEO_RESPONSES, Table
from reeltally.session import run_concurrently
from reeltally.sources.quarantine import WHOLE_RESPONSE, Quarantine
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables, read_table

# The columns that identify the request in each response log.
REQUEST_KEYS = {
    CHANNEL_RESPONSES: [],
    PLAYLIST_PAGES: ["playlist_id", "page_token"],
    VIDEO_RESPONSES: ["video_id"],
}


def quarantine_bad_responses(
    responses: DataFrame, log: Table, quarantine: Quarantine
) -> DataFrame:
    """Quarantine the bad responses in a response log and return them.

    `recovered` indicates whether the same request got a valid response on the same run day. It is null for logs
    that do not record their requests.
    """
    is_invalid = F.isnotnull("fault")
    classified = materialize(
        parse_responses(responses).select(
            "response_id",
            "run_day",
            F.struct("run_day", *REQUEST_KEYS[log]).alias("request"),
            F.col("fault").alias("reason"),
            error_code().alias("error_code"),
            F.when(is_invalid, F.col("body")).alias("body"),
        )
    )
    quarantine.add_responses(
        log, classified.withColumn("item_nr", F.lit(WHOLE_RESPONSE))
    )

    failures = classified.dropna(subset="reason").drop("body").distinct()
    if REQUEST_KEYS[log]:
        recovery_by_request = classified.groupBy("request").agg(
            F.bool_or(F.isnull("reason")).alias("recovered")
        )
        failures = join_skewed(failures, recovery_by_request, ["request"])
    else:
        failures = failures.withColumn("recovered", F.lit(None).cast("boolean"))
    source_table = F.lit(log.name).alias("source_table")
    return failures.select(
        source_table, "response_id", "run_day", "reason", "error_code", "recovered"
    )


def compute_coverage(pages: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Count the listed videos per playlist and run day by fetch status, using the best outcome for each video."""
    fetch_statuses = (
        parse_responses(video_responses)
        .groupBy("run_day", "video_id")
        .agg(
            F.when(F.bool_or(has_items()), "fetched")
            .when(F.bool_or(has_empty_items()), "gone")
            .otherwise("failed")
            .alias("answer")
        )
    )
    listed_videos = page_entries(pages).select(*LISTING, "video_id").distinct()
    status = F.when(
        F.isnotnull("video_id"), F.coalesce("answer", F.lit("not_requested"))
    )
    status_counts = (
        F.count_if(status == name).alias(name)
        for name in ("fetched", "gone", "failed", "not_requested")
    )
    return (
        join_skewed(listed_videos, fetch_statuses, ["run_day", "video_id"], "left")
        .groupBy(*LISTING)
        .agg(F.count("video_id").alias("listed"), *status_counts)
    )


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine responses that contain no data, and return them with the reason and whether a retry succeeded."""
    quarantine = Sandbox(spark).quarantine
    jobs = (
        partial(
            quarantine_bad_responses, read_table(spark, folder, log), log, quarantine
        )
        for log in REQUEST_KEYS
    )
    return union_by_name(run_concurrently(spark, jobs))


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listed videos that were fetched, gone, failed or not requested, per playlist and run day."""
    tables = Tables(spark, folder)
    return compute_coverage(tables.playlist_pages, tables.video_responses)
