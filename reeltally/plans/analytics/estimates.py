"""Approximate aggregations using sketches and samples. Tasks shuffle fixed-size summaries instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import week_start
from reeltally.functions.words import terms
from reeltally.operators.picks import top_n_per_group
from reeltally.operators.series import daily_view_gains
from reeltally.operators.texts import remove_stop_words
from reeltally.schemas import DAY, VIDEO_COUNTERS
from reeltally.sources.tables import Tables

# The theta sketch keeps the 2^14 lowest hashes. Counts are exact up to that size, with 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000

# Heavy hitters have at least this share of a day's words. The sketch size limits count error to 0.035% of the total.
HEAVY_HITTER_MIN_SHARE = 0.0015
MAX_TRACKED_WORDS = 10_000


def estimate_distinct_counts(facts: DataFrame, statics: DataFrame) -> DataFrame:
    """Count facts with a match in `statics` and estimate their distinct videos and titles by day, week and overall."""
    # Hashing keeps title strings out of the join and counts empty titles, which the sketch would otherwise skip.
    hashed = statics.select(
        "video_id",
        F.xxhash64("video_id").alias("videos"),
        F.xxhash64("title").alias("titles"),
    )
    columns = ("videos", "titles")
    sketches = (
        F.theta_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name) for name in columns
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in columns
    )
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in (
            ("day", F.col(DAY)),
            ("week", week_start(DAY)),
            ("total", F.lit(None).cast("date")),
        )
    )
    return (
        facts.join(hashed, "video_id")
        .groupBy(DAY)
        .agg(F.count("*").alias("facts"), *sketches)
        .select("facts", *columns, F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("facts").alias("facts"), *estimates)
    )


def estimate_gain_quantiles(facts: DataFrame) -> DataFrame:
    """For each day, count the videos with a day-over-day view delta and estimate the quantiles of those deltas."""
    percentiles = F.percentile_approx(
        "view_gain", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        percentiles[position].alias(name) for position, name in enumerate(QUANTILES)
    )
    return (
        daily_view_gains(facts)
        .groupBy(DAY)
        .agg(F.count("*").alias("videos"), *quantile_columns)
    )


def estimate_frequent_words(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find the heavy-hitter words in the distinct titles of each `snapshot_day`, with approximate counts."""
    # Titles repeat across daily bundles, so group by title to tokenize each one only once.
    titles = (
        records.dropna(subset="title")
        .groupBy("title")
        .agg(F.collect_set("snapshot_day").alias("days"))
    )
    words = titles.select("days", F.explode(terms(F.lower("title"))).alias("word"))
    top_words = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(MAX_TRACKED_WORDS),
        F.lit(MAX_TRACKED_WORDS),
    )
    return (
        remove_stop_words(words, "word", stop_words)
        .select("word", F.explode("days").alias("snapshot_day"))
        .groupBy("snapshot_day")
        .agg(top_words.alias("frequent"), F.count("*").alias("total_words"))
        .select(
            "snapshot_day",
            F.inline("frequent").alias("word", "occurrences"),
            "total_words",
        )
        .filter(F.col("occurrences") >= HEAVY_HITTER_MIN_SHARE * F.col("total_words"))
    )


def magnitude(count: Column) -> Column:
    """Return the number of decimal digits in `count` if it is positive, otherwise 0."""
    return F.when(count > 0, F.length(count.cast("string"))).otherwise(0).cast("bigint")


def stratified_sample(
    facts: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` facts per day and view count magnitude; `weight` is the inverse sampling fraction.

    Rows are selected by a hash of the key, so the sample depends on `seed` and not on row order or task retries.
    """
    stratum_keys = [DAY, "magnitude"]
    hashed = facts.withColumns(
        {
            "magnitude": magnitude(F.col("view_count")),
            "lot": F.xxhash64(F.lit(seed), DAY, "video_id"),
        }
    )
    weights = hashed.groupBy(*stratum_keys).agg(
        F.greatest(F.count("*") / per_stratum, F.lit(1.0)).alias("weight")
    )
    sampled = top_n_per_group(
        hashed, stratum_keys, ["lot", "video_id"], per_stratum, "draw_nr"
    )
    return sampled.join(weights, stratum_keys).select(
        DAY, "video_id", *VIDEO_COUNTERS, "magnitude", "weight"
    )


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct video and title counts per day, per week and overall."""
    tables = Tables(spark, folder)
    return estimate_distinct_counts(tables.video_variables, tables.video_statics)


def approx_view_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's approximate p50, p90 and p99 view gains, as a benchmark for individual videos."""
    return estimate_gain_quantiles(Tables(spark, folder).video_variables)


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent title words per bundle day, for word clouds over time before the data is loaded."""
    tables = Tables(spark, folder)
    return estimate_frequent_words(tables.bundle_videos, tables.stop_words)


def video_scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of each day's videos that is small enough to plot and retains rare high-view videos."""
    return stratified_sample(Tables(spark, folder).video_variables)
