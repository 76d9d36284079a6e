"""Segment channels by size using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.operators.series import get_latest_snapshots
from reeltally.plans.models.layout import repartition_deterministically
from reeltally.schemas import CHANNEL_COUNTERS, DAY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

_CHANNELS_PER_PARTITION = 100_000
_NUM_RESTARTS = 20


def segment_channels(
    evolution: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each channel's latest counters and its `segment`, numbered from 0 in ascending order of subscribers.

    Features are the standardized logarithms of the counters. Segments are never empty, and there are fewer than
    `num_segments` only if there are too few distinct feature vectors.
    """
    channels = materialize(get_latest_snapshots(evolution, "channel_id").drop(DAY))
    log_counters = {
        counter: F.log1p(F.greatest(counter, F.lit(0))) for counter in CHANNEL_COUNTERS
    }
    # Cast to float to drop the low-order digits, so the scaling statistics do not depend on summation order.
    stats = channels.agg(
        F.count("*").alias("channels"),
        F.count_distinct(*log_counters.values()).alias("points"),
        F.array(
            *(F.avg(column).cast("float") for column in log_counters.values())
        ).alias("means"),
        F.array(
            *(F.stddev_pop(column).cast("float") for column in log_counters.values())
        ).alias("deviations"),
    ).first()
    num_clusters = min(num_segments, stats.points)
    if num_clusters <= 1:
        return channels.withColumn("segment", F.lit(0).cast("bigint"))

    scaling_params = zip(log_counters.values(), stats.means, stats.deviations)
    features = array_to_vector(
        F.array(
            *(
                (column - mean) / (stddev or 1.0)
                for column, mean, stddev in scaling_params
            )
        )
    )
    train_df = repartition_deterministically(
        channels, ["channel_id"], stats.channels, _CHANNELS_PER_PARTITION
    )
    for attempt in range(_NUM_RESTARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=200,
            tol=2e-3,
        )
        predictions = kmeans.fit(train_df.withColumn("features", features)).transform(
            channels.withColumn("features", features)
        )
        clusters = (
            predictions.groupBy("prediction")
            .agg(F.avg(log_counters["subscribers"]).cast("float"))
            .collect()
        )
        if len(clusters) == num_clusters:
            sorted_cluster_ids = [
                cluster_id
                for cluster_id, _ in sorted(clusters, key=lambda row: (row[1], row[0]))
            ]
            segment = (
                F.array_position(
                    array_literal(sorted_cluster_ids, "int"), F.col("prediction")
                )
                - 1
            )
            return predictions.select(*channels.columns, segment.alias("segment"))
    raise RuntimeError(
        f"k-means left a segment empty in each of {_NUM_RESTARTS} attempts"
    )


def channel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster channels into five segments by subscribers, views and video count, so each can share one chart."""
    return segment_channels(Tables(spark, folder).channel_evolution)
