"""Joins on skewed keys, and prefilters that reduce shuffle size."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.bloom import apply_bloom_filter
from reeltally.operators.days import day_partition_filter
from reeltally.schemas import DAY
from reeltally.session import run_concurrently

# A broadcast table of this many 64-bit hashes takes a few hundred megabytes at most.
MAX_BROADCAST_HASHES = 5_000_000
# The same size bound holds for this many snapshot keys, because ID length is limited.
MAX_BROADCAST_SNAPSHOTS = 500_000


def join_skewed(
    rows: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to aggregates grouped by the same key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on their partitioning. Aggregating by the join key breaks the first condition, and grouping by it
    afterwards breaks the second. Adding a hash of the key to the join keys gives the join its own shuffles, so it
    can always be split. Spark still broadcasts `agg_df` if runtime statistics show that it is small.
    """
    key_hash = F.xxhash64(*key)
    hashed_df, hashed_agg_df = (
        df.withColumn("key_hash", key_hash) for df in (rows, agg_df)
    )
    return hashed_df.join(hashed_agg_df, ["key_hash", *key], how).drop("key_hash")


def prefilter(
    rows: DataFrame, wanted: DataFrame, key: str, limit: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Keep all rows whose `key` is in `wanted`, and drop as many others as possible without shuffling `rows`.

    Counts `wanted` first. Up to `limit` keys, their hashes are broadcast and only collisions cause false positives.
    Above `limit`, a size-bounded Bloom filter is used instead, with a slightly higher false positive rate.
    """
    if (num_keys := wanted.count()) > limit:
        return apply_bloom_filter(rows, wanted, [key], num_keys)
    hashes_df = F.broadcast(wanted.select(F.xxhash64(key).alias("wanted_hash")))
    return rows.join(hashes_df, F.xxhash64(key) == F.col("wanted_hash"), "left_semi")


def prefilter_by_keys(
    stored_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    batch_size: int | None = None,
) -> DataFrame:
    """Bloom-filter `stored_df` by the keys in `batch_df`, or return it unchanged if it is no larger than the batch.

    Pass the batch's row count as `batch_size`, if known, to avoid counting it again.
    """
    if batch_size is None:
        batch_size, stored_count = run_concurrently(
            batch_df.sparkSession, (batch_df.count, stored_df.count)
        )
    else:
        stored_count = stored_df.count()
    return (
        apply_bloom_filter(stored_df, batch_df, key, batch_size)
        if batch_size < stored_count
        else stored_df
    )


def join_by_day(
    read_days: Callable[[list[date]], DataFrame],
    snapshots_df: DataFrame,
    entity_col: str,
    how: str = "inner",
    limit: int = MAX_BROADCAST_SNAPSHOTS,
) -> DataFrame:
    """Call `read_days` for the days in the materialized `snapshots_df` and join the result to it by entity and day.

    A few old series span every historical day, while the latest days are needed in full. The days with the fewest
    snapshots, up to `limit` snapshots in total, therefore use a broadcast join. Only the other days are shuffled.
    """
    day_counts = sorted(
        (count, day) for day, count in snapshots_df.groupBy(DAY).count().collect()
    )
    split_idx = sum(
        total <= limit for total in accumulate(count for count, _ in day_counts)
    )
    sparse_days, dense_days = (
        [day for _, day in subset]
        for subset in (day_counts[:split_idx], day_counts[split_idx:])
    )
    sparse_df = read_days(sparse_days).join(
        F.broadcast(snapshots_df.filter(day_partition_filter(sparse_days))),
        [entity_col, DAY],
        how,
    )
    return sparse_df.unionByName(
        read_days(dense_days).join(
            snapshots_df.filter(day_partition_filter(dense_days)),
            [entity_col, DAY],
            how,
        )
    )
