"""First, last and top-N row selection for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest `order` for each key. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, key, order, F.min)


def last_by(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest `order` for each key. Each task shuffles only one row per key."""
    return _select_row_per_key(rows, key, order, F.max)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full. This holds
    for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, which defaults to 1000.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return (
        rows.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("bigint"))
    )


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Structs compare field by field, so appending the remaining columns keeps them and breaks ties deterministically.
    key_and_order_cols = {*key, *(name for name in order if isinstance(name, str))}
    row_struct = F.struct(
        *order, *(name for name in rows.columns if name not in key_and_order_cols)
    )
    return (
        rows.groupBy(*key)
        .agg(agg_func(row_struct).alias("picked"))
        .select(*key, "picked.*")
        .select(*rows.columns)
    )
