"""Video growth reports: weekly totals, daily gains, launch curves and view spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import array_median, rate, week_start
from reeltally.operators.joins import join_skewed
from reeltally.operators.medians import exact_median
from reeltally.operators.picks import top_n_per_group
from reeltally.operators.series import (
    daily_view_gains,
    series_window,
    latest,
    with_deltas,
)
from reeltally.plans.marts.videos import (
    VIDEO_SERIES_KEY,
    compute_video_gains,
    build_video_history,
)
from reeltally.schemas import DAY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

LAUNCH_AGES = (1, 7, 28)

# A spike is a daily gain of at least SPIKE_MIN_GAIN views and at least SPIKE_FACTOR times the median gain over the
# preceding SPIKE_LOOKBACK_DAYS. The lookback window must contain at least SPIKE_MIN_HISTORY daily gains.
SPIKE_MIN_GAIN = 100
SPIKE_FACTOR = 5
SPIKE_LOOKBACK_DAYS = 14
SPIKE_MIN_HISTORY = 7


def compute_weekly_totals(gains: DataFrame) -> DataFrame:
    """Sum gains by channel and week, with subtotals and a grand total. A gain counts in the week its interval ends."""
    metrics = ("view", "like", "comment")
    # Pre-aggregating by video and week needs no shuffle and leaves a seventh of the rows for the four grouping sets.
    per_video_week = gains.groupBy(
        *VIDEO_SERIES_KEY, week_start(DAY).alias("week_start")
    ).agg(*(F.sum(f"{metric}_delta").alias(metric) for metric in metrics))
    grain = F.array(*map(F.lit, ("channel_week", "channel", "week", "total")))[
        F.grouping_id().cast("int")
    ]
    totals = per_video_week.cube("channel_id", "week_start").agg(
        grain.alias("grain"),
        F.count_distinct("video_id").alias("videos"),
        *(F.sum(metric).alias(f"{metric}_gain") for metric in metrics),
        rate(F.sum("like"), F.sum("view")).alias("like_rate"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def get_fastest_growing_videos(gains: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` videos by views per day for each channel and day, with their share of its positive gains."""
    keys = ["channel_id", DAY]
    views_per_day = (F.col("view_delta") / F.col("days_delta")).alias("views_per_day")
    growing_videos = gains.filter(F.col("view_delta") > 0).select(
        *keys, "video_id", views_per_day
    )
    totals = growing_videos.groupBy(*keys).agg(F.sum("views_per_day").alias("total"))
    top = top_n_per_group(
        growing_videos, keys, [F.desc("views_per_day"), "video_id"], top_n, "video_rank"
    )
    return (
        top.join(totals, keys)
        .withColumn("share_of_channel", F.col("views_per_day") / F.col("total"))
        .drop("total")
    )


def compute_launch_curves(history: DataFrame) -> DataFrame:
    """For videos tracked since launch, compute views at fixed ages and day-7 views relative to the channel median."""
    age = F.col("video_age")
    views_at_age = (
        F.when(F.max(age) >= days, latest("view_count", age <= days)).alias(
            f"views_day_{days}"
        )
        for days in LAUNCH_AGES
    )
    curves = materialize(
        history.filter(age >= 0)
        .groupBy("channel_id", "video_id")
        .agg(F.min(age).alias("first_age"), *views_at_age)
        .filter(F.col("first_age") <= 1)
        .drop("first_age")
    )
    with_baseline = join_skewed(
        curves,
        exact_median(curves, ["channel_id"], "views_day_7", "usual"),
        ["channel_id"],
    )
    return with_baseline.withColumn(
        "vs_channel", rate(F.col("views_day_7"), F.col("usual"))
    ).drop("usual")


def interpolate_daily_views(facts: DataFrame) -> DataFrame:
    """Return each video's view count for every day from its first to its last snapshot, linearly interpolating gaps."""
    gap_days = F.col("days_delta")
    view_delta = F.col("view_delta").cast("double")
    days_back = F.col("days_back")
    interpolated = (F.col("view_count") - F.col("view_delta")) + view_delta * (
        gap_days - days_back
    ) / gap_days
    return (
        with_deltas(facts, ["video_id"], ["view_count"])
        .withColumn(
            "days_back",
            F.explode(
                F.sequence(F.lit(0), F.coalesce(gap_days.cast("int") - 1, F.lit(0)))
            ),
        )
        .select(
            "video_id",
            F.date_sub(DAY, days_back).alias("calendar_day"),
            (days_back == 0).alias("observed"),
            F.when(days_back == 0, F.col("view_count"))
            .otherwise(interpolated)
            .alias("estimated_views"),
            (view_delta / gap_days).alias("daily_gain"),
        )
    )


def detect_spikes(facts: DataFrame) -> DataFrame:
    """Find the days on which a video's view gain far exceeds its trailing median."""
    gain = F.col("view_gain")
    prior_gains = F.col("earlier_gains")
    lookback_window = series_window("video_id").rangeBetween(-SPIKE_LOOKBACK_DAYS, -1)
    return (
        daily_view_gains(facts)
        .withColumn("earlier_gains", F.collect_list(gain).over(lookback_window))
        .filter((gain >= SPIKE_MIN_GAIN) & (F.size(prior_gains) >= SPIKE_MIN_HISTORY))
        .filter(gain / SPIKE_FACTOR >= F.array_min(prior_gains))
        .select("video_id", DAY, gain, array_median(prior_gains).alias("baseline"))
        .filter(gain >= SPIKE_FACTOR * F.col("baseline"))
    )


def weekly_engagement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return video view, like and comment gains by channel and week, with subtotals and like rates."""
    tables = Tables(spark, folder)
    return compute_weekly_totals(
        compute_video_gains(tables.video_variables, tables.video_statics)
    )


def top_videos_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's ten fastest-growing videos per day, with their titles."""
    tables = Tables(spark, folder)
    top = get_fastest_growing_videos(
        compute_video_gains(tables.video_variables, tables.video_statics)
    )
    enriched = top.join(
        tables.video_statics.select(*VIDEO_SERIES_KEY, "title"), VIDEO_SERIES_KEY
    )
    return enriched.select(
        "channel_id",
        DAY,
        "video_rank",
        "video_id",
        "title",
        "views_per_day",
        "share_of_channel",
    )


def video_launch_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return video views after 1, 7 and 28 days, and first-week views relative to the channel median."""
    tables = Tables(spark, folder)
    return compute_launch_curves(
        build_video_history(
            tables.video_variables, tables.video_statics, keep_orphans=False
        )
    )


def video_daily_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each video's irregular snapshots into a continuous daily series of views and gains."""
    return interpolate_daily_views(Tables(spark, folder).video_variables)


def video_view_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a video's view gain spiked to at least five times its trailing median."""
    return detect_spikes(Tables(spark, folder).video_variables)
