"""Helpers for joining narrow lookup tables back to the wide rows they were computed from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.reeltally.llm.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# Estimated size of a row with a few fixed-width columns in a broadcast hash table.
_ROW_BYTES = 96


def document_key() -> dict[str, Column]:
    """Return the key that identifies a document. The text hash only matters for null or duplicate ids."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "text_hash": F.xxhash64("text")}


def key_from_names(*names: str) -> dict[str, Column]:
    """Build a join key from columns that have the same names on both sides."""
    return {name: F.col(name) for name in names}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def materialize_lookup(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Materialize `df` and mark it for broadcast if it is small enough."""
    return broadcast_if_small(materialize(df), variable_bytes)


def broadcast_if_small(
    df: DataFrame, variable_bytes: Column | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within the session's limit.

    Larger tables are left to a shuffle join. `variable_bytes` is the size of the strings and arrays in a row.
    """
    row_bytes = (
        F.lit(_ROW_BYTES)
        if variable_bytes is None
        else F.zeroifnull(variable_bytes) + _ROW_BYTES
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return F.broadcast(df) if estimated_bytes <= limit else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `df` on a null-safe key, avoiding column name collisions.

    `key` maps each key column of `lookup` to an expression over `df`. The other columns of `lookup` are added,
    replacing columns of the same name. Semi and anti joins add no columns. If `lookup` is not broadcast, each side
    gets its own shuffle, which lets adaptive query execution split skewed keys.
    """
    added_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup.columns if name not in key]
    )
    names_by_alias = {
        f"own_{position}": name for position, name in enumerate(df.columns)
    }
    left = df.select("*", *key.values()).toDF(
        *names_by_alias, *(f"left_{name}" for name in key)
    )
    right = lookup.select(
        *(F.col(name).alias(f"right_{name}") for name in (*key, *added_cols))
    )
    joined = left.join(
        right,
        [F.col(f"left_{name}").eqNullSafe(F.col(f"right_{name}")) for name in key],
        how,
    )
    return joined.select(
        *(
            F.col(alias).alias(name)
            for alias, name in names_by_alias.items()
            if name.lower() not in added_cols
        ),
        *(F.col(f"right_{name}").alias(name) for name in added_cols),
    )


def salted_join(
    postings: DataFrame, probes: DataFrame, key: str, salt_by: Column, bucket_size: int
) -> DataFrame:
    """Join `probes` to `postings` on `key`, salting skewed keys to spread their rows across tasks.

    A key with more than `bucket_size` rows in `postings` is split into salt buckets by the hash of `salt_by`, and its
    probes are replicated to every bucket.
    """
    bucket_counts = postings.groupBy(key).agg(
        F.ceil(F.count("*") / bucket_size).alias("slices")
    )
    skewed_keys = materialize_lookup(bucket_counts.filter("slices > 1"))
    num_buckets = F.coalesce("slices", F.lit(1))
    salted = join_lookup(postings, skewed_keys, key_from_names(key)).withColumn(
        "slice", F.pmod(F.xxhash64(salt_by), num_buckets)
    )
    replicated = join_lookup(probes, skewed_keys, key_from_names(key)).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("slices")
        .hint("merge")
        .join(replicated.drop("slices"), [key, "slice"])
        .drop("slice")
    )
