"""Channel catalogue reports: upload cadence and performance by video duration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import days_between, rate
from reeltally.operators.joins import join_skewed
from reeltally.operators.medians import exact_median
from reeltally.operators.series import series_window, get_latest_snapshots
from reeltally.schemas import VIDEO_COUNTERS
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

# Inclusive upper bound of each duration band, in seconds. Longer videos are `very_long`.
DURATION_BANDS = {"unknown": 0, "short": 60, "medium": 1200, "long": 3600}


def with_latest_counters(statics: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each video to the counters of its latest snapshot, dropping videos without facts."""
    return join_skewed(statics, get_latest_snapshots(facts, "video_id"), ["video_id"])


def compute_upload_cadence(statics: DataFrame) -> DataFrame:
    """Compute each channel's upload counts, gaps between upload days and most frequent weekday (Monday is 1)."""
    # Pre-aggregate by day so that even the largest channel's window partition has at most one row per day.
    daily_uploads = statics.groupBy("channel_id", "created_on").count()
    gap_days = days_between(
        F.lag("created_on").over(series_window("channel_id", day="created_on")),
        "created_on",
    )
    weekday_counts = F.array(
        *(
            F.sum(F.when(F.weekday("created_on") == day, F.col("count")))
            for day in range(7)
        )
    )
    return (
        daily_uploads.withColumn("gap", gap_days)
        .groupBy("channel_id")
        .agg(
            F.sum("count").alias("videos"),
            F.count("*").alias("upload_days"),
            F.min("created_on").alias("first_upload"),
            F.max("created_on").alias("last_upload"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.array_position(weekday_counts, F.array_max(weekday_counts)).alias(
                "usual_weekday"
            ),
        )
    )


def duration_band(seconds: Column) -> Column:
    """Map a duration in seconds to its band name."""
    return F.coalesce(
        *(F.when(seconds <= limit, band) for band, limit in DURATION_BANDS.items()),
        F.lit("very_long"),
    )


def compute_band_performance(videos: DataFrame) -> DataFrame:
    """Aggregate video counters into median views and like and comment rates by duration band and publication year."""
    banded_videos = videos.select(
        duration_band(F.col("duration")).alias("band"),
        F.year("created_on").cast("bigint").alias("created_year"),
        *VIDEO_COUNTERS,
    )
    extra_aggs = (
        F.count("*").alias("videos"),
        rate(F.sum("like_count"), F.sum("view_count")).alias("like_rate"),
        rate(F.sum("comment_count"), F.sum("view_count")).alias("comment_rate"),
    )
    stats = exact_median(
        materialize(banded_videos),
        ["band", "created_year"],
        "view_count",
        "median_views",
        *extra_aggs,
    )
    return stats.select(
        "band", "created_year", "videos", "median_views", "like_rate", "comment_rate"
    )


def upload_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how regularly each channel publishes."""
    return compute_upload_cadence(Tables(spark, folder).video_statics)


def duration_band_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare views, likes and comments across duration bands for each publication year."""
    tables = Tables(spark, folder)
    return compute_band_performance(
        with_latest_counters(tables.video_statics, tables.video_variables)
    )
