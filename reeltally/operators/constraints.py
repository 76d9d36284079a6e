"""Row validation against the not-null and maximum length constraints of a table definition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Check(NamedTuple):
    """A constraint on one column. `failed` is true for rows that violate it."""

    violation: str
    column: str
    failed: Column


def missing(columns: Iterable[str]) -> list[Check]:
    """Build not-null checks for the columns. Empty strings are not treated as missing."""
    return [Check("missing", column, F.isnull(column)) for column in columns]


def too_long(
    max_lengths: Mapping[str, int], **length_funcs: Callable[[Column], Column]
) -> list[Check]:
    """Build maximum length checks for string columns, measured in code points.

    A column that is shortened before it is stored can have a custom length function. The cheap conditions are
    evaluated first, so that function only runs on strings whose raw length exceeds the limit.
    """
    checks = []
    for column, limit in max_lengths.items():
        failed = F.expr(
            f"octet_length({column}) > {limit} AND length({column}) > {limit}"
        )
        if column in length_funcs:
            failed &= length_funcs[column](F.col(column)) > limit
        checks.append(Check("too_long", column, failed))
    return checks


def first_violation(checks: Iterable[Check]) -> Column:
    """Return the first failed check as a string such as `too_long:title`, or null if all pass."""
    return F.coalesce(
        *(F.when(check.failed, f"{check.violation}:{check.column}") for check in checks)
    )


def find_violations(df: DataFrame, id_col: str, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed check, with `id_col`, `violation` and `column_name`."""
    violations = (
        F.when(
            failed,
            F.struct(
                F.lit(violation).alias("violation"), F.lit(column).alias("column_name")
            ),
        )
        for violation, column, failed in checks
    )
    return df.select(id_col, F.inline(F.array(*violations))).filter(
        F.isnotnull("violation")
    )
