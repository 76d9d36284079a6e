"""Operations on a table's day column, which has low cardinality regardless of table size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.schemas import DAY


def get_distinct_days(df: DataFrame, day_col: str = DAY) -> list[date]:
    """Return the distinct non-null days, oldest first."""
    return sorted(day for (day,) in df.select(day_col).dropna().distinct().collect())


def count_rows_per_day(df: DataFrame, day_col: str = DAY) -> dict[date, int]:
    """Return the row count for each non-null day, oldest first."""
    return dict(sorted(df.select(day_col).dropna().groupBy(day_col).count().collect()))


def latest_day(df: DataFrame, day_col: str = DAY) -> Column:
    """Return the latest day as a literal, which allows partition pruning, or null if there are no rows."""
    return F.lit(df.agg(F.max(day_col)).first()[0]).cast("date")


def day_partition_filter(days: Iterable[date], day_col: str = DAY) -> Column:
    """Build a predicate that matches any of `days` and allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"{day_col} IN ({date_literals})") if date_literals else F.lit(False)


def with_day_number(
    df: DataFrame, days: Iterable[date], output_col: str, day_col: str = DAY
) -> DataFrame:
    """Add the zero-based index of each row's day in `days`. Rows on other days are dropped."""
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    day_numbers_df = single_row_df.select(
        F.posexplode(array_literal(days, "date")).alias(output_col, day_col)
    )
    return df.join(F.broadcast(day_numbers_df), day_col)


def repartition_by_day(
    df: DataFrame, row_counts: Mapping[date, int], hash_col: str, rows_per_task: int
) -> DataFrame:
    """Repartition by day into partitions of about `rows_per_task` rows, using the estimated daily `row_counts`.

    Small days share a partition, and large days are split by the hash of `hash_col`. Unlike a rebalance, which
    uses compressed size, this bounds the task size of a step that multiplies the row count.
    """
    *offsets, total_rows = accumulate(row_counts.values(), initial=0)
    arrays = (
        array_literal(row_counts, "date"),
        array_literal(offsets, "bigint"),
        array_literal(row_counts.values(), "bigint"),
    )
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    day_ranges_df = single_row_df.select(
        F.inline(F.arrays_zip(*arrays)).alias(DAY, "day_start", "day_size")
    )
    position = F.zeroifnull(
        F.col("day_start") + F.pmod(F.xxhash64(hash_col), "day_size")
    )
    assigned_df = df.join(F.broadcast(day_ranges_df), DAY, "left").select(
        *df.columns, (position / rows_per_task).cast("int")
    )
    num_partitions = max(1, ceil(total_rows / rows_per_task))
    return (
        assigned_df.toDF(*df.columns, "slice_nr")
        .repartitionById(num_partitions, F.col("slice_nr"))
        .drop("slice_nr")
    )
