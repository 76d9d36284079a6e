"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each document is included once per whole epoch of its source. For the
fractional epoch, documents are ordered by a seeded hash and sampled until the target is reached. The plan has one row
per source, so applying it does not shuffle texts, and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.expressions import WORD_PATTERN, index_range, null_to_empty
from reeltally.llm.lookups import join_lookup, key_from_names, materialize_lookup
from reeltally.operators.ordinals import with_row_number
from reeltally.sources.scratch import materialize

_DRAW_BITS = 62


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines how many copies of each document in `docs` to include.

    `sources` holds each source's `source_size`, `weight`, `target` and `whole_epochs`, plus `last_draw`, the inclusive
    cutoff up to which a document's random draw gives it one extra copy.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def account(self) -> DataFrame:
        """Return one row per document with its `size`, source statistics, `copies` and sampled word count (`taken`)."""
        planned = join_lookup(
            self.sizes, self.sources, key_from_names("source")
        ).withColumn("copies", _num_copies(F.col("draw")))
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "weight",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each row of `docs`, unchanged, once per planned copy."""
        rows = self.docs.select(
            F.struct("*").alias("row"), "source", _random_draw(self.seed).alias("draw")
        )
        planned = join_lookup(rows, self.sources, key_from_names("source"))
        return planned.select(
            "row", F.explode(index_range(_num_copies(F.col("draw")).cast("int")))
        ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix with a budget of `share` times the word count of `docs`, allocated by the `weight` of each `source`.

    Each source's sampled word count is within half a document of its target. A null source is treated like any other.
    Sources without a positive weight or without words are excluded, and multiple weights for a source are summed. If
    the budget exceeds the combined caps, every weighted source stops at its cap. Null and empty texts have size 0, and
    long texts are never truncated. Duplicate rows all count towards the size and are sampled together, as if they were
    one document. Empty input gives empty output.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _random_draw(seed).alias("draw"),
        )
    )
    num_docs, total_words = sizes.agg(F.count("*"), F.sum("size")).first()

    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    weighted = join_lookup(
        source_sizes, source_weights, key_from_names("source")
    ).withColumn("weight", F.greatest("weight", F.lit(0.0)))
    targets = water_fill(materialize(weighted), share * (total_words or 0), max_epochs)
    epochs = targets.withColumn(
        "whole_epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )
    sources = join_lookup(
        epochs, _find_draw_cutoffs(sizes, epochs, num_docs), key_from_names("source")
    )
    return Mix(docs, sizes, materialize_lookup(sources, F.octet_length("source")), seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code point order with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "position"
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column that allocates `budget` by `weight`, capped at `max_epochs` times `source_size`.

    Each iteration clamps the sources that exceed their cap and redistributes the remaining budget among the others.
    The words per unit of weight only increase, so a clamped source stays clamped. Each iteration collects just two
    sums to the driver, regardless of the number of sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_clamped = cap < weight * level
        clamped_words, unclamped_weight = sources.agg(
            F.sum(F.when(is_clamped, cap)), F.sum(F.when(~is_clamped, weight))
        ).first()
        next_level = (
            (budget - (clamped_words or 0.0)) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _random_draw(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _num_copies(draw: Column) -> Column:
    return F.col("whole_epochs") + F.when(draw <= F.col("last_draw"), 1).otherwise(0)


def _find_draw_cutoffs(sizes: DataFrame, epochs: DataFrame, num_docs: int) -> DataFrame:
    """Find the draw at which each source's fractional epoch ends.

    Draws are bucketed by range to locate the bucket containing the cutoff, and then only that bucket is searched. Each
    step sorts about sqrt(`num_docs`) rows per source, and the result does not depend on the bucketing.
    """
    remaining_words = (
        F.col("target") - F.col("whole_epochs") * F.col("source_size")
    ).alias("wanted")
    bucketed = sizes.withColumn(
        "range", F.shiftright("draw", _DRAW_BITS - num_docs.bit_length() // 2)
    )
    bucket_sizes = bucketed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    cutoff_buckets = _find_cutoff_rows(
        join_lookup(
            bucket_sizes,
            epochs.select("source", remaining_words),
            key_from_names("source"),
        ),
        "range",
    ).drop("size")
    cutoff_buckets = materialize_lookup(cutoff_buckets, F.octet_length("source"))
    candidates = join_lookup(
        bucketed, cutoff_buckets, key_from_names("source", "range"), "inner"
    )
    cutoff_rows = _find_cutoff_rows(
        candidates.groupBy("source", "wanted", "draw").agg(F.sum("size").alias("size")),
        "draw",
    )
    overshoots = 2 * F.col("wanted") < F.col("size")
    return cutoff_rows.select(
        "source", (F.col("draw") - overshoots.cast("int")).alias("last_draw")
    )


def _find_cutoff_rows(df: DataFrame, order: str) -> DataFrame:
    """Return the row per source where cumulative `size` reaches `wanted`, with earlier rows deducted from `wanted`."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order)
    ) - F.col("size")
    remaining = df.withColumn("wanted", F.col("wanted") - preceding_size)
    return remaining.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
