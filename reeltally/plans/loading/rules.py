"""Validation, deduplication and text cleaning rules shared by all loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.text import clean_length, clean_text
from reeltally.operators.bloom import apply_bloom_filter
from reeltally.operators.constraints import first_violation, missing, too_long
from reeltally.operators.joins import prefilter, prefilter_by_keys
from reeltally.operators.picks import first_by
from reeltally.operators.reshape import with_columns_evaluated_once
from reeltally.schemas import VIDEO_STATICS, Table
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

# Sort orders for bundle rows: by the bundle's snapshot day, and by its arrival time.
SNAPSHOT_ORDER = ("snapshot_day", "row_id")
ARRIVAL_ORDER = ("arrived_at", "row_id")


def get_required_bundle_columns(table: Table) -> list[str]:
    """Return the required columns except `descr`, as bundles cannot distinguish an empty description from null."""
    return [name for name in table.required if name != "descr"]


def rejection_reason(table: Table) -> Column:
    """Return a row's first constraint violation, or null if it is valid. Length limits apply to the cleaned text."""
    length_checks = too_long(table.limits, title=clean_length, descr=clean_length)
    return first_violation(missing(get_required_bundle_columns(table)) + length_checks)


def filter_valid_lines(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that satisfy the table's constraints."""
    if table is VIDEO_STATICS:
        # Prevent predicate pushdown: cleaned text lengths are too expensive to compute before joins reduce the rows.
        return (
            with_columns_evaluated_once(df, valid=rejection_reason(table).isNull())
            .filter("valid")
            .drop("valid")
        )
    return df.filter(rejection_reason(table).isNull())


def quarantine_invalid_lines(
    df: DataFrame, table: Table, quarantine: Quarantine
) -> None:
    """Quarantine the rows that violate the table's constraints."""
    quarantine.add_lines(
        table, with_columns_evaluated_once(df, reason=rejection_reason(table))
    )


def get_identity_columns(table: Table) -> list[str]:
    """Return the columns used to match existing rows. Videos match on `video_id`, regardless of channel."""
    return ["video_id"] if table is VIDEO_STATICS else list(table.key)


def with_clean_text(videos_df: DataFrame) -> DataFrame:
    """Clean `title` and `descr` for storage. A null description becomes an empty string."""
    descr = F.coalesce("descr", F.lit(""))
    return videos_df.withColumns(
        {"title": clean_text(F.col("title")), "descr": clean_text(descr)}
    )


def get_dedup_key_and_order(
    table: Table, by_arrival: bool
) -> tuple[list[str], tuple[str, str]]:
    """Return the deduplication key and the sort order whose first row is kept.

    Use `by_arrival` for streaming, where results must not depend on batch boundaries: the first row to
    arrive is kept, and a video listed under several channels is loaded only under the first.
    """
    return (
        (get_identity_columns(table), ARRIVAL_ORDER)
        if by_arrival
        else (list(table.key), SNAPSHOT_ORDER)
    )


def get_first_versions(
    df: DataFrame, table: Table, by_arrival: bool = False
) -> DataFrame:
    """Return the first valid row for each key, with its `snapshot_day`.

    Every bundle repeats the text of all videos, so each video's earliest bundle is found without the text columns.
    A Bloom filter then drops almost all rows of later bundles before the sort.
    """
    if table is VIDEO_STATICS:
        key_cols, (time_col, _) = get_dedup_key_and_order(table, by_arrival)
        # Nulls sort first, so the minimum must be null if any value is null.
        min_time = F.when(F.count(time_col) == F.count("*"), F.min(time_col)).alias(
            time_col
        )
        earliest_df = materialize(
            filter_valid_lines(df, table).groupBy(*key_cols).agg(min_time)
        )
        df = apply_bloom_filter(
            df, earliest_df, [*key_cols, time_col], earliest_df.count()
        )
    return get_first_versions_single_pass(df, table, by_arrival)


def get_first_versions_single_pass(
    df: DataFrame, table: Table, by_arrival: bool = False
) -> DataFrame:
    """Deduplicate like `get_first_versions`, but sort full rows in one pass. Suits narrow or prefiltered rows."""
    key_cols, order_cols = get_dedup_key_and_order(table, by_arrival)
    select_cols = dict.fromkeys([*table.columns, "snapshot_day", *order_cols])
    return first_by(
        filter_valid_lines(df, table).select(*select_cols), key_cols, order_cols
    ).select(*table.columns, "snapshot_day")


def get_new_rows(
    bundle_df: DataFrame, existing_df: DataFrame, table: Table, by_arrival: bool = False
) -> DataFrame:
    """Return the first versions that are not yet stored, ready to append. Text is cleaned only for these few rows."""
    existing_df = prefilter_by_keys(
        existing_df.select(*get_identity_columns(table)),
        bundle_df,
        get_identity_columns(table),
    )
    if table is VIDEO_STATICS:
        # Every bundle repeats the text of all existing videos. Prefilter by ID to avoid shuffling those rows.
        new_ids_df = (
            bundle_df.select("video_id")
            .distinct()
            .join(existing_df, "video_id", "left_anti")
        )
        bundle_df = prefilter(bundle_df, new_ids_df, "video_id")
    new_df = get_first_versions(bundle_df, table, by_arrival).join(
        existing_df, get_identity_columns(table), "left_anti"
    )
    return with_clean_text(new_df) if table is VIDEO_STATICS else new_df


def clean_video_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's distinct title and description pairs from the bundles, cleaned for storage."""
    text_groups = Tables(spark, folder).bundle_videos.groupBy(
        "video_id", "title", "descr"
    )
    return with_clean_text(text_groups.agg(F.min("row_id").alias("row_id"))).select(
        "row_id", "video_id", "title", "descr"
    )


def video_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest valid bundle row for each channel and video, without cleaning its text."""
    return get_first_versions(Tables(spark, folder).bundle_videos, VIDEO_STATICS)


def new_videos_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the videos that the bundles would add to the warehouse, without loading them."""
    tables = Tables(spark, folder)
    new_df = get_new_rows(tables.bundle_videos, tables.video_statics, VIDEO_STATICS)
    return new_df.select(*VIDEO_STATICS.columns, "snapshot_day")
