"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import join_skewed


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group, with the exact median of `value_col` as `output_col` and any `extra_aggs`.

    Spark's built-in median holds every distinct value of a group in one task's memory. This function first uses a
    quantile sketch to find guaranteed lower and upper bounds on each group's median. Clamping values to those
    bounds preserves the median and reduces the distinct count to at most about `6 / accuracy` of the group size.
    `accuracy` therefore trades sketch size against memory and never changes the result.

    `df` is read twice. Its grouping columns must not be null.
    """
    margin = min(2 / accuracy, 0.5)
    bounds_df = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
        F.count(value_col).alias("group_size"),
    )
    # Skip clamping for small groups, where the margin is less than one row and might not span both middle values.
    bounds_df = bounds_df.filter(F.col("group_size") > 2 * accuracy).drop("group_size")
    low = F.col("bracket")[0]
    high = F.col("bracket")[1]
    clamped = (
        F.when(F.col(value_col) < low, low)
        .when(F.col(value_col) > high, high)
        .otherwise(F.col(value_col))
    )
    return (
        join_skewed(df, bounds_df, group_cols, "left")
        .groupBy(*group_cols)
        .agg(F.median(clamped).alias(output_col), *extra_aggs)
    )
