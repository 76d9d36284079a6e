"""Video history: each snapshot's counters and age, and their deltas from the previous snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import age_days
from reeltally.operators.reshape import get_metric_cells, to_long_paired, to_long
from reeltally.operators.series import delta_of, with_deltas
from reeltally.plans.sandbox import Sandbox
from reeltally.schemas import DAY, VIDEO_COUNTERS, VIDEO_MART
from reeltally.sources.tables import Tables

# A video can belong to several channels, with one time series per channel.
VIDEO_SERIES_KEY = ["video_id", "channel_id"]

_ID_COLUMNS = ["channel_id", DAY, "video_id"]
_ACTUALS_ATTRIBUTES = VIDEO_COUNTERS | {"video_age": "VideoAge"}
_DELTA_ATTRIBUTES = {
    delta_of(counter): attribute for counter, attribute in VIDEO_COUNTERS.items()
} | {"days_delta": "VideoAge"}
VIDEO_CELLS = get_metric_cells(_ACTUALS_ATTRIBUTES, _DELTA_ATTRIBUTES)


def build_video_history(
    facts_df: DataFrame, statics_df: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Return one row per fact and channel, adding `channel_id`, `created_on` and `video_age` (null for orphan facts)."""
    metadata_df = statics_df.select(*VIDEO_SERIES_KEY, "created_on")
    return facts_df.join(
        metadata_df, "video_id", "left" if keep_orphans else "inner"
    ).withColumn("video_age", age_days())


def compute_video_deltas(
    facts_df: DataFrame, statics_df: DataFrame, keep_orphans: bool = True
) -> DataFrame:
    """Add deltas (null for orphan facts) to the output of `build_video_history`. The join and window share one shuffle."""
    deltas_df = with_deltas(
        build_video_history(facts_df, statics_df, keep_orphans),
        VIDEO_SERIES_KEY,
        VIDEO_COUNTERS,
    )
    return deltas_df.withColumns(
        {
            delta_col: F.when(F.isnotnull("channel_id"), F.col(delta_col))
            for delta_col in _DELTA_ATTRIBUTES
        }
    )


def compute_video_gains(facts_df: DataFrame, statics_df: DataFrame) -> DataFrame:
    """Return video deltas, excluding orphan facts and the first snapshot of each series."""
    return compute_video_deltas(facts_df, statics_df, keep_orphans=False).dropna(
        subset="days_delta"
    )


def video_mart(deltas_df: DataFrame) -> DataFrame:
    """Unpivot the output of `compute_video_deltas` into up to four actuals and four deltas per snapshot."""
    return to_long(deltas_df, _ID_COLUMNS, _ACTUALS_ATTRIBUTES, _DELTA_ATTRIBUTES)


def video_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the views, likes and comments each video gained between consecutive snapshots, excluding orphan facts."""
    tables = Tables(spark, folder)
    gains_df = compute_video_gains(tables.video_variables, tables.video_statics)
    return gains_df.select(
        "channel_id", "video_id", DAY, "days_delta", *map(delta_of, VIDEO_COUNTERS)
    )


def video_actuals_vs_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual value and its delta, if any, per video snapshot and attribute."""
    tables = Tables(spark, folder)
    return to_long_paired(
        compute_video_deltas(tables.video_variables, tables.video_statics),
        _ID_COLUMNS,
        _ACTUALS_ATTRIBUTES,
        _DELTA_ATTRIBUTES,
    )


def video_level_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the long-format video mart and read it back."""
    tables = Tables(spark, folder)
    marts = Sandbox(spark).marts
    marts.publish(
        {
            VIDEO_MART: video_mart(
                compute_video_deltas(tables.video_variables, tables.video_statics)
            )
        }
    )
    return marts.read(VIDEO_MART)
