"""Deterministic partitioning for reproducible model training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], row_count: int, rows_per_partition: int
) -> DataFrame:
    """Repartition and sort by a unique `key`, so that partitioning and row order depend only on the data.

    Random sampling in Spark ML estimators depends on partition and row position. With this layout, the same seed
    produces the same model regardless of how the input was stored or the size of the cluster.
    """
    return df.repartition(
        max(1, math.ceil(row_count / rows_per_partition)), *key
    ).sortWithinPartitions(*key)
