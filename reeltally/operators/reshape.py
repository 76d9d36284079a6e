"""DataFrame unions, and conversion between wide format and the long format of the marts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.schemas import ACTUALS, EVOLUTION


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the rows found in exactly one input, using null-safe equality. Neither input may contain duplicates."""
    return (
        left_df.unionByName(right_df)
        .groupBy(*left_df.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def to_long(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    actuals: Mapping[str, str],
    evolution: Mapping[str, str],
) -> DataFrame:
    """Unpivot to one row per non-null cell, with `id_cols`, `attribute`, `analysis_type` and `metric_value`.

    `actuals` and `evolution` map the value and delta columns, respectively, to their attribute names.
    """
    cell_exprs = [
        f"'{attribute}', '{analysis_type}', double({column})"
        for analysis_type, attributes in ((ACTUALS, actuals), (EVOLUTION, evolution))
        for column, attribute in attributes.items()
    ]
    return _unpivot(
        wide_df, id_cols, cell_exprs, "attribute, analysis_type, metric_value"
    ).filter(F.isnotnull("metric_value"))


def to_long_paired(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    actuals: Mapping[str, str],
    evolution: Mapping[str, str],
) -> DataFrame:
    """Unpivot like `to_long`, but to one row per attribute, with its value in `actuals` and delta in `evolution`."""
    value_cols, delta_cols = (
        {attribute: column for column, attribute in mapping.items()}
        for mapping in (actuals, evolution)
    )
    pair_exprs = [
        f"'{attribute}', double({value_cols.get(attribute, 'NULL')}), double({delta_cols.get(attribute, 'NULL')})"
        for attribute in value_cols | delta_cols
    ]
    return _unpivot(
        wide_df, id_cols, pair_exprs, "attribute, actuals, evolution"
    ).dropna(how="all", subset=["actuals", "evolution"])


def get_metric_cells(
    actuals: Mapping[str, str], evolution: Mapping[str, str]
) -> tuple[tuple[str, str], ...]:
    """Return every (`attribute`, `analysis_type`) pair that `to_long` produces for these columns."""
    return tuple(
        (name, kind)
        for kind, mapping in ((ACTUALS, actuals), (EVOLUTION, evolution))
        for name in mapping.values()
    )


def find_changed_cells(
    old_df: DataFrame,
    new_df: DataFrame,
    id_cols: Sequence[str],
    cells: Sequence[tuple[str, str]],
) -> DataFrame:
    """Return the `cells` that differ between two long tables, with `old_value` and `metric_value` (null if missing).

    Each task pivots cells with the same `id_cols` into one row, which avoids shuffling IDs and labels for every cell.
    """
    dfs_by_side = {"old": old_df, "new": new_df}
    labels = [f"'{name}', '{kind}'" for name, kind in cells]
    when_clauses = (
        f"WHEN attribute = '{name}' AND analysis_type = '{kind}' THEN {i}"
        for i, (name, kind) in enumerate(cells)
    )
    cell_index_expr = f"CASE {' '.join(when_clauses)} END AS cell"
    combined_df = union_by_name(
        df.selectExpr(*id_cols, cell_index_expr, f"metric_value AS {side}")
        for side, df in dfs_by_side.items()
    )
    pivot_aggs = (
        F.expr(f"max(if(cell = {i}, {side}, NULL)) AS {side}_{i}")
        for side in dfs_by_side
        for i in range(len(cells))
    )
    # Unlike a join, groupBy treats null IDs as equal.
    wide_df = combined_df.groupBy(*id_cols).agg(*pivot_aggs)
    pair_exprs = [
        f"{label}, double(old_{i}), double(new_{i})" for i, label in enumerate(labels)
    ]
    long_df = _unpivot(
        wide_df,
        id_cols,
        pair_exprs,
        "attribute, analysis_type, old_value, metric_value",
    )
    return long_df.filter("old_value IS DISTINCT FROM metric_value")


def _unpivot(
    wide_df: DataFrame, id_cols: Sequence[str], row_exprs: Sequence[str], aliases: str
) -> DataFrame:
    structs = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    return wide_df.selectExpr(*id_cols, f"inline(array({structs})) AS ({aliases})")


def filter_actuals(long_df: DataFrame) -> DataFrame:
    """Keep only the actuals rows of a long-format mart and drop `analysis_type`."""
    return long_df.filter(F.col("analysis_type") == ACTUALS).drop("analysis_type")


def to_wide(
    long_df: DataFrame, id_cols: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per `id_cols`, with each attribute's mean `metric_value` in the column mapped to it."""
    means = (
        F.avg(F.when(F.col("attribute") == attribute, F.col("metric_value"))).alias(
            column
        )
        for column, attribute in attributes.items()
    )
    return (
        long_df.filter(F.col("attribute").isin(*attributes.values()))
        .groupBy(*id_cols)
        .agg(*means)
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row regardless of how often it is referenced.

    Spark inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    values_struct = F.struct(
        *(expression.alias(name) for name, expression in columns.items())
    )
    return df.select(
        *(name for name in df.columns if name not in columns),
        F.inline(F.array(values_struct)),
    )
