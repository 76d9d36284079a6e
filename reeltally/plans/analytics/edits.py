"""Change history reconstructed from the bundles, since the warehouse keeps only the first version of each record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.measures import rate
from reeltally.operators.picks import first_by
from reeltally.operators.series import series_window
from reeltally.sources.tables import Tables


def get_first_daily_records(
    records: DataFrame, key_column: str, *columns: str
) -> DataFrame:
    """Deduplicate by key and `snapshot_day`, keeping the first record with no nulls in `columns`."""
    complete_records = records.select(
        key_column, "snapshot_day", "row_id", *columns
    ).dropna()
    return first_by(complete_records, [key_column, "snapshot_day"], ["row_id"]).drop(
        "row_id"
    )


def versions(records: DataFrame, key_column: str, tracked_column: str) -> DataFrame:
    """Build an SCD Type 2 history of `tracked_column` per key. Reverting to an earlier value starts a new version."""
    window = series_window(key_column, day="snapshot_day")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        get_first_daily_records(records, key_column, tracked_column)
        .withColumns(
            {
                "sighting_nr": F.row_number().over(window),
                "sightings": F.count("*").over(unbounded_window),
                "unchanged": F.lag(tracked_column)
                .over(window)
                .eqNullSafe(F.col(tracked_column)),
            }
        )
        .filter(~F.col("unchanged"))
    )
    next_start = F.coalesce(F.lead("sighting_nr").over(window), F.col("sightings") + 1)
    return version_starts.select(
        key_column,
        F.row_number().over(window).cast("bigint").alias("version_nr"),
        tracked_column,
        F.col("snapshot_day").alias("valid_from"),
        F.lead("snapshot_day").over(window).alias("valid_to"),
        (next_start - F.col("sighting_nr")).alias("days_seen"),
    )


def compute_title_change_effects(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute views per day for up to `window_days` days before and after each title change, and their ratio."""
    window = series_window("video_id", day="snapshot_day")
    snapshot = F.struct("snapshot_day", "view_count")
    daily_records = get_first_daily_records(
        records, "video_id", "title", "view_count"
    ).withColumns(
        {
            "old_title": F.lag("title").over(window),
            "earliest": F.first(snapshot).over(window.rangeBetween(-window_days, -1)),
            "latest": F.last(snapshot).over(window.rangeBetween(1, window_days)),
        }
    )
    rate_before = _views_per_day(F.col("earliest"), snapshot)
    rate_after = _views_per_day(snapshot, F.col("latest"))
    return daily_records.filter(F.col("title") != F.col("old_title")).select(
        "video_id",
        F.col("snapshot_day").alias("changed_on"),
        "old_title",
        F.col("title").alias("new_title"),
        rate_before.alias("rate_before"),
        rate_after.alias("rate_after"),
        rate(rate_after, rate_before).alias("lift"),
    )


def _views_per_day(start: Column, end: Column) -> Column:
    return (end.view_count - start.view_count) / F.datediff(
        end.snapshot_day, start.snapshot_day
    )


def video_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's title history as numbered versions with validity date ranges."""
    return versions(Tables(spark, folder).bundle_videos, "video_id", "title")


def channel_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's name history as numbered versions, to identify outdated names on the dashboard."""
    return versions(Tables(spark, folder).bundle_channels, "channel_id", "channel_name")


def title_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a video's views per day in the week before and the week after each title change."""
    return compute_title_change_effects(Tables(spark, folder).bundle_videos)
