"""Audit the pseudonymised marts for channel re-identification risk.

Channel creation dates, upload dates and video durations are published unchanged and can be looked up publicly.
A channel is exposed if these quasi-identifiers match no other channel in the marts. A trace is a video's upload date
and duration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import union_by_name
from reeltally.operators.sets import with_supersets
from reeltally.plans.marts.publish import publish_marts
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import (
    CHANNEL_DIRECTORY,
    CHANNEL_MART,
    VIDEO_DIRECTORY,
    WAREHOUSE_TABLES,
)
from reeltally.sources.marts import MartStore
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import read_tables

QUASI_IDENTIFIERS = ["created_on", "minutes"]


def audit_exposure(marts: MartStore) -> DataFrame:
    """Return one row of re-identification metrics per published channel, using only the current mart release.

    `same_opening` counts the channels with the same creation date, and `candidates` those that have all its `traces`.
    Both include the channel itself, and are null if it has no creation date or no videos, respectively. A channel is
    `exposed` if either count is 1. `candidates` is always 1 for a channel with `unique_traces`.
    """
    release = marts.current()
    creation_dates_df = materialize(
        release.read(CHANNEL_MART).select("channel_id", "created_on").distinct()
    )
    date_counts_df = (
        creation_dates_df.dropna()
        .groupBy("created_on")
        .agg(F.count("*").alias("same_opening"))
    )
    date_matches_df = join_skewed(
        creation_dates_df, date_counts_df, ["created_on"], "left"
    )
    trace_matches_df = with_supersets(
        release.read(VIDEO_DIRECTORY), "channel_id", QUASI_IDENTIFIERS
    )

    channel_groups = union_by_name(
        [release.read(CHANNEL_DIRECTORY), date_matches_df, trace_matches_df]
    ).groupBy("channel_id")
    return channel_groups.agg(
        F.max("same_opening").alias("same_opening"),
        F.zeroifnull(F.max("size")).alias("traces"),
        F.zeroifnull(F.max("unique")).alias("unique_traces"),
        F.max("containing").alias("candidates"),
    ).withColumn("exposed", F.least("same_opening", "candidates").eqNullSafe(1))


def pseudonym_exposure_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish pseudonymised marts, and report which channels can be re-identified from dates and video durations."""
    marts = Sandbox(spark).marts
    publish_marts(read_tables(spark, folder, WAREHOUSE_TABLES), marts)
    return audit_exposure(marts)
