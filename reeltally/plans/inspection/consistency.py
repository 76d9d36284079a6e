"""Consistency audits that compare the warehouse tables with each other and with the bundles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days, day_partition_filter
from reeltally.operators.picks import last_by
from reeltally.operators.reshape import union_by_name
from reeltally.plans.loading.rules import ARRIVAL_ORDER, filter_valid_lines
from reeltally.schemas import DAY, VIDEO_COUNTERS, VIDEO_VARIABLES
from reeltally.sources.tables import Tables


def find_integrity_violations(
    details: DataFrame,
    channel_facts: DataFrame,
    statics: DataFrame,
    video_facts: DataFrame,
) -> DataFrame:
    """Find ids that are missing from a related table or duplicated, with the number of affected rows."""
    details_count = F.col("in_details")
    statics_count = F.col("in_statics")
    facts_count = F.col("in_facts")
    channel_counts = _count_rows_per_id(
        "channel_id", in_details=details, in_facts=channel_facts, in_statics=statics
    )
    video_counts = _count_rows_per_id(
        "video_id", in_statics=statics, in_facts=video_facts
    )
    channel_checks = {
        "channel_without_details": F.when(details_count == 0, facts_count),
        "channel_without_facts": F.when(facts_count == 0, details_count),
        "videos_of_unknown_channel": F.when(details_count == 0, statics_count),
    }
    video_checks = {
        "video_without_statics": F.when(statics_count == 0, facts_count),
        "video_without_facts": F.when(facts_count == 0, statics_count),
        "video_in_several_channels": F.when(statics_count > 1, statics_count),
    }
    return union_by_name(
        [
            _list_problems(channel_counts, channel_checks),
            _list_problems(video_counts, video_checks),
        ]
    )


def reconcile(
    channel_facts: DataFrame, statics: DataFrame, video_facts: DataFrame
) -> DataFrame:
    """Compare each channel's reported view and video counts with the totals aggregated from its videos, per day."""
    reported_totals = channel_facts.select(
        "channel_id",
        DAY,
        F.col("views").alias("reported_views"),
        F.col("video_nr").alias("reported_videos"),
    )
    computed_totals = (
        video_facts.join(statics, "video_id")
        .groupBy("channel_id", DAY)
        .agg(
            F.sum("view_count").alias("summed_views"),
            F.count("*").alias("counted_videos"),
        )
    )
    differences = {
        "views_gap": F.col("reported_views") - F.col("summed_views"),
        "videos_gap": F.col("reported_videos") - F.col("counted_videos"),
    }
    joined = reported_totals.join(computed_totals, ["channel_id", DAY], "full")
    return joined.fillna(0, ["summed_views", "counted_videos"]).withColumns(differences)


def compare_with_stored_facts(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each video's latest incoming record with its stored fact, counting outcomes per day present in both."""
    key = list(VIDEO_VARIABLES.key)
    counters = F.struct(*VIDEO_COUNTERS)
    incoming = filter_valid_lines(lines, VIDEO_VARIABLES).select(
        *key, *ARRIVAL_ORDER, counters.alias("offered")
    )
    stored = facts.filter(day_partition_filter(get_distinct_days(incoming))).select(
        *key, counters.alias("stored")
    )
    return (
        last_by(
            incoming.filter(day_partition_filter(get_distinct_days(stored))),
            key,
            ARRIVAL_ORDER,
        )
        .join(stored, key, "full")
        .groupBy(DAY)
        .agg(
            F.count_if(F.col("offered") == F.col("stored")).alias("agreeing"),
            F.count_if(F.col("offered") != F.col("stored")).alias("differing"),
            F.count_if(F.isnull("offered")).alias("only_stored"),
            F.count_if(F.isnull("stored")).alias("only_offered"),
        )
    )


def _count_rows_per_id(id_column: str, **tables: DataFrame) -> DataFrame:
    tagged = union_by_name(
        df.select(F.col(id_column).alias("entity_id"), F.lit(1).alias(name))
        for name, df in tables.items()
    )
    return tagged.groupBy("entity_id").agg(
        *(F.count(name).alias(name) for name in tables)
    )


def _list_problems(counts: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    check_results = (
        F.struct(F.lit(name).alias("problem"), row_count.alias("row_count"))
        for name, row_count in checks.items()
    )
    violations = counts.select("entity_id", F.inline(F.array(*check_results))).filter(
        F.col("row_count") > 0
    )
    return violations.select("problem", "entity_id", "row_count")


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report referential integrity violations in the warehouse that cause the marts to drop or duplicate rows."""
    tables = Tables(spark, folder)
    return find_integrity_violations(
        tables.channel_details,
        tables.channel_evolution,
        tables.video_statics,
        tables.video_variables,
    )


def channel_video_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each channel's reported view and video counts against its video facts, per day."""
    tables = Tables(spark, folder)
    return reconcile(
        tables.channel_evolution, tables.video_statics, tables.video_variables
    )


def stored_day_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that repairing each stored day from the bundles would keep, update, delete and insert."""
    tables = Tables(spark, folder)
    return compare_with_stored_facts(tables.bundle_videos, tables.video_variables)
