"""Time series continuity audits: snapshot gaps, series that end early, and decreasing counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.days import get_distinct_days, with_day_number
from reeltally.operators.joins import join_skewed
from reeltally.operators.reshape import union_by_name
from reeltally.operators.series import latest, with_deltas
from reeltally.schemas import DAY, VIDEO_COUNTERS
from reeltally.sources.tables import Tables

MISSED_CRAWLS_THRESHOLD = 3


def find_snapshot_gaps(facts: DataFrame, id_column: str) -> DataFrame:
    """Find gaps between an entity's snapshots. `missed_runs` counts gap days with snapshots of other entities."""
    runs = with_day_number(
        facts.select(id_column, DAY), get_distinct_days(facts), "run"
    )
    missing_days = F.col("days_delta") - 1
    return (
        with_deltas(runs, [id_column], ["run"])
        .filter(missing_days > 0)
        .select(
            F.col(id_column).alias("entity_id"),
            F.date_sub(DAY, missing_days.cast("int")).alias("gap_start"),
            F.date_sub(DAY, 1).alias("gap_end"),
            missing_days.alias("missing_days"),
            (F.col("run_delta") - 1).cast("bigint").alias("missed_runs"),
        )
    )


def find_missing_videos(
    statics: DataFrame,
    facts: DataFrame,
    min_missed_crawls: int = MISSED_CRAWLS_THRESHOLD,
) -> DataFrame:
    """Find videos whose channel was crawled on at least `min_missed_crawls` days after their latest fact."""
    history = facts.join(statics.select("channel_id", "video_id"), "video_id")
    latest_facts = history.groupBy("channel_id", "video_id").agg(
        F.max(DAY).alias("last_seen"), latest("view_count").alias("last_view_count")
    )
    crawl_days = (
        history.select("channel_id", DAY)
        .distinct()
        .groupBy("channel_id")
        .agg(F.collect_list(DAY).alias("crawls"))
    )
    missed_crawl_count = F.size(
        F.filter("crawls", lambda day: day > F.col("last_seen"))
    ).cast("bigint")
    candidates = join_skewed(latest_facts, crawl_days, ["channel_id"]).withColumn(
        "missed_crawls", missed_crawl_count
    )
    return candidates.filter(F.col("missed_crawls") >= min_missed_crawls).drop("crawls")


def find_counter_decreases(facts: DataFrame) -> DataFrame:
    """Find every decrease in a video's counters, with the first day the counter recovered to its previous value."""
    series = facts.groupBy("video_id").agg(
        F.sort_array(F.collect_list(F.struct(DAY, *VIDEO_COUNTERS))).alias("series")
    )
    return series.select(
        "video_id", F.inline(F.concat(*map(_counter_decreases, VIDEO_COUNTERS)))
    )


def _counter_decreases(counter: str) -> Column:
    def detect_decrease(current: Column, index: Column) -> Column:
        previous_value = F.get("series", index - 1)[counter]
        recoveries = F.filter(
            "series",
            lambda snapshot: (snapshot[DAY] > current[DAY])
            & (snapshot[counter] >= previous_value),
        )
        decrease = F.struct(
            current[DAY].alias(DAY),
            F.lit(VIDEO_COUNTERS[counter]).alias("attribute"),
            previous_value.alias("value_before"),
            current[counter].alias("value_after"),
            F.get(recoveries, 0)[DAY].alias("recovered_on"),
        )
        return F.when(current[counter] < previous_value, decrease)

    return F.array_compact(F.transform("series", detect_decrease))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report gaps in each channel's and video's history, distinguishing missed fetches from days with no run."""
    tables = Tables(spark, folder)
    gaps_by_kind = {
        "channel": find_snapshot_gaps(tables.channel_evolution, "channel_id"),
        "video": find_snapshot_gaps(tables.video_variables, "video_id"),
    }
    return union_by_name(
        gaps.select(F.lit(kind).alias("kind"), "*")
        for kind, gaps in gaps_by_kind.items()
    )


def vanished_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Report videos that were probably deleted or hidden: their snapshots end while their channel is still crawled."""
    tables = Tables(spark, folder)
    return find_missing_videos(tables.video_statics, tables.video_variables)


def counter_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Report decreases in cumulative video counters, caused by purges or hidden counts, and when they recovered."""
    return find_counter_decreases(Tables(spark, folder).video_variables)
