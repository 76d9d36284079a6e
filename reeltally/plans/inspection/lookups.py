"""Warehouse lookups: table previews, point lookups by video, and the full sorted history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import latest_day
from reeltally.operators.ordinals import (
    with_row_number_single_partition,
    with_row_number,
)
from reeltally.plans.marts.videos import build_video_history
from reeltally.schemas import DAY, VIDEO_COUNTERS, VIDEO_STATICS, Table
from reeltally.sources.tables import Tables, read_table


def get_most_viewed_video(facts: DataFrame) -> str | None:
    """Return the id of the most viewed video on the latest day, breaking ties by lowest id."""
    latest_facts = facts.filter(F.col(DAY) == latest_day(facts))
    top_video = (
        latest_facts.orderBy(F.desc("view_count"), "video_id")
        .select("video_id")
        .first()
    )
    return None if top_video is None else top_video.video_id


def table_preview(
    spark: SparkSession, folder: str, table: Table = VIDEO_STATICS, num_rows: int = 5
) -> DataFrame:
    """Return the first rows of a warehouse table, ordered by its key so that the result is deterministic."""
    return with_row_number_single_partition(
        read_table(spark, folder, table).orderBy(*table.key).limit(num_rows),
        table.key,
        "row_position",
    )


def video_point_lookup(
    spark: SparkSession, folder: str, video_id: str | None = None
) -> DataFrame:
    """Return all snapshots of one video, defaulting to the most viewed video on the latest day."""
    facts = Tables(spark, folder).video_variables
    return facts.filter(
        F.col("video_id")
        == (get_most_viewed_video(facts) if video_id is None else video_id)
    )


def video_history_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full video history with channel and age, numbering rows by snapshot day, publication date and ids."""
    tables = Tables(spark, folder)
    history = build_video_history(tables.video_variables, tables.video_statics)
    numbered = with_row_number(
        history, [DAY, "created_on", "video_id", "channel_id"], "row_position", start=1
    )
    return numbered.select(
        "row_position",
        DAY,
        "created_on",
        "channel_id",
        "video_id",
        *VIDEO_COUNTERS,
        "video_age",
    )
