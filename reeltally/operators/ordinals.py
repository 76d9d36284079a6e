"""Global row numbering and ranking without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.operators.joins import join_skewed
from reeltally.sources.scratch import materialize

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by `order`, beginning at `start`. Ties are broken arbitrarily.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected. The
    partitions are materialized once, so the numbers are stable across task retries.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("range_nr", F.spark_partition_id())
        .withColumn(
            output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        )
    )
    row_counts = dict(sorted_df.groupBy("range_nr").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=start,
    )
    return sorted_df.withColumn(
        output_col,
        F.col(output_col) + array_literal(offsets, "bigint")[F.col("range_nr")],
    ).drop("range_nr")


def with_row_number_single_partition(
    df: DataFrame, order: Sequence[str], output_col: str, descending: bool = False
) -> DataFrame:
    """Number rows from 1 in a single task. Use only for small inputs, bounded by a limit or by the number of days."""
    row_struct = F.struct(
        *order, *(column for column in df.columns if column not in order)
    )
    sorted_df = df.agg(
        F.sort_array(F.collect_list(row_struct), asc=not descending).alias("rows")
    )
    numbered_df = sorted_df.select(F.posexplode("rows").alias("index", "row"))
    return numbered_df.select(
        (F.col("index") + 1).cast("bigint").alias(output_col), "row.*"
    ).select(output_col, *df.columns)


def rank_descending(
    df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank all rows by the non-null `value_col`, descending. The rank is 1 plus the number of rows with a higher value.

    `key` uniquely identifies a row. It lets many tied rows span several partitions and does not affect the ranks.
    """
    numbered_df = with_row_number(df, [F.desc(value_col), *key], output_col, start=1)
    ranks_df = numbered_df.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return join_skewed(numbered_df.drop(output_col), ranks_df, [value_col])
