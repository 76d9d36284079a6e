"""SimHash fingerprints and pigeonhole blocking, using only DataFrame operations.

Each SimHash bit is a majority vote over a text's feature hashes. When split into blocks, the fingerprints of two
similar texts match on at least one block, so a join on blocks finds them (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007).

If every feature contributes to every bit, changing 5% of the words flips 10% of the bits, and only blocks too narrow
to be selective stay unchanged. That works for documents, whose near-duplicates differ far less, but not for lines.
For lines, each block samples a few features of its own, so an edit affects only blocks that use the edited features.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.reshape import with_columns_evaluated_once

FEATURES_PER_BLOCK = 5

_BITS = 64
_BLOCKS_PER_PACK = 4


def seats(num_blocks: int) -> Column:
    """Return `num_blocks` evenly spaced anchor positions on the hash ring."""
    # Spark only sorts an array without boxing if its elements are known to be non-nullable.
    return F.array(
        *(
            F.lit(i * 2**_BITS // num_blocks - 2 ** (_BITS - 1))
            for i in range(num_blocks)
        )
    )


def simhash_blocks(df: DataFrame) -> DataFrame:
    """Replace non-empty feature `hashes` and ring anchors (`seats`) with one 64-bit `block` and `block_nr` per anchor.

    Each block is the bitwise majority of the five distinct features after its anchor on the hash ring, so a feature
    affects the same blocks regardless of its position in the text. With fewer than five features, some are reused.
    """
    blocks = unpack_blocks(
        packed_blocks(df.withColumn("hashes", F.array_distinct("hashes")))
    )
    return blocks.withColumn(
        "block_nr", F.col("pack_nr") * _BLOCKS_PER_PACK + F.col("block_nr")
    ).drop("pack_nr")


def packed_blocks(df: DataFrame) -> DataFrame:
    """Compute `simhash_blocks` for already distinct `hashes`, packing several blocks per row as `pack_nr` and `pack`.

    Packing reduces the row count, which makes the result cheaper to store.
    """
    ring = F.col("hashes")
    passthrough_cols = [name for name in df.columns if name not in ("hashes", "seats")]
    df = with_columns_evaluated_once(df, hashes=F.sort_array(ring))
    df = with_columns_evaluated_once(df, merged=F.sort_array(F.concat(ring, "seats")))
    df = df.withColumn(
        "pack_nr",
        F.expr(f"explode(sequence(0, int((size(seats) - 1) DIV {_BLOCKS_PER_PACK})))"),
    )
    block_indices = {
        f"block_{offset}": F.col("pack_nr") * _BLOCKS_PER_PACK + offset
        for offset in range(_BLOCKS_PER_PACK)
    }
    start_indices = {
        name: F.array_position("merged", F.get("seats", i)).cast("int") - 1 - i
        for name, i in block_indices.items()
    }
    feature_cols = {
        f"{name}_voter_{i}": F.get(ring, (F.col(name) + i) % F.col("size"))
        for name in block_indices
        for i in range(FEATURES_PER_BLOCK)
    }
    with_features = with_columns_evaluated_once(
        df, size=F.size(ring), **start_indices
    ).withColumns(feature_cols)
    blocks = (
        _bitwise_majority(
            *(F.col(f"{name}_voter_{i}") for i in range(FEATURES_PER_BLOCK))
        ).alias(name)
        for name in block_indices
    )
    return with_features.select(
        *passthrough_cols, "pack_nr", F.struct(*blocks).alias("pack")
    )


def unpack_blocks(packs: DataFrame) -> DataFrame:
    """Explode each `pack` into one row per `block`, with its index within the pack as `block_nr`."""
    blocks = F.array(*(f"pack.block_{offset}" for offset in range(_BLOCKS_PER_PACK)))
    return (
        packs.select("*", F.posexplode(blocks).alias("block_nr", "block"))
        .drop("pack")
        .dropna(subset="block")
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that two fingerprints within Hamming distance `max_distance` match under at least one.

    Larger inputs get more and wider masks, to keep random collisions below the number of fingerprints.
    """
    num_blocks = max_distance + 1
    while _BITS * (num_blocks - max_distance) < num_blocks * min(
        num_fingerprints.bit_length() + 1, 48
    ):
        num_blocks += 1
    single_block_masks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = (
        sum(subset)
        for subset in combinations(single_block_masks, num_blocks - max_distance)
    )
    return [mask - (mask >> (_BITS - 1) << _BITS) for mask in unsigned_masks]


def _bitwise_majority(a: Column, b: Column, c: Column, d: Column, e: Column) -> Column:
    """Return the bits that are set in at least three of the five inputs."""
    at_least_one = c.bitwiseOR(d).bitwiseOR(e)
    all_three = c.bitwiseAND(d).bitwiseAND(e)
    at_least_two = c.bitwiseAND(d).bitwiseOR(c.bitwiseOR(d).bitwiseAND(e))
    return all_three.bitwiseOR(at_least_two.bitwiseAND(a.bitwiseOR(b))).bitwiseOR(
        at_least_one.bitwiseAND(a).bitwiseAND(b)
    )
