"""Near-duplicate document clustering by SimHash Hamming distance, using BK-trees.

Fingerprints are deduplicated first, then sharded by several bit masks, chosen so that any two fingerprints within the
radius share at least one shard. Each fingerprint is therefore looked up in a few small trees rather than in all of
them. Trees are built on the executors and stored as rows. They are broadcast to the search tasks if small enough, and
shuffled otherwise. An oversized shard is split into several trees, each searched in its own task, and each search
emits only enough links to connect the matches it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.bk_tree import BKTree
from reeltally.llm.components import merge_connected_components
from reeltally.llm.expressions import (
    WORD_PATTERN,
    ascii_lower,
    index_range,
    let,
    matches,
    null_to_empty,
)
from reeltally.llm.lookups import (
    join_lookup,
    broadcast_if_small,
    key_from_names,
    document_key,
    materialize_lookup,
    alias_columns,
)
from reeltally.llm.simhash import block_masks
from reeltally.llm.workers import map_batches, spread
from reeltally.sources.scratch import materialize_with_cleanup, materialize

SHINGLE_WORDS = 3
RADIUS = 3
# Target number of fingerprints per shard, and per tree when an oversized shard is split.
SHARD_SIZE = 256
TREE_SIZE = 2048

_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return the `doc_id`, SimHash `fingerprint` (a signed long) and `component_id` of each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lower-cased. Every shingle, including repeats, is hashed with XXH64. A
    fingerprint bit is set if more than half of the hashes have it set, so a tie gives 0. A text shorter than a shingle
    counts as one shingle, and long texts use all their shingles. Null and empty texts have fingerprint 0, which matches
    like any other. Fingerprints match if their Hamming distance is at most `radius`, and `component_id` is the smallest
    non-null id in the connected component. Duplicate rows get the same result, other columns are ignored, and empty
    input gives empty output. `tree_size` only affects how the work is partitioned, never the result.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    components = _find_components(
        fingerprints, F.col("doc_id"), radius, tree_size
    ).withColumnRenamed("first", "component_id")
    return join_lookup(fingerprints, components, key_from_names("fingerprint")).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id (nulls first) per `fingerprint_groups` component.

    Rows are returned unchanged. Rows with the same id and text count as one document and are kept or dropped together.
    """
    key = document_key()
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    clustered = join_lookup(
        fingerprints,
        _find_components(fingerprints, F.struct(*key), radius, TREE_SIZE),
        key_from_names("fingerprint"),
    )
    return join_lookup(
        docs,
        materialize_lookup(
            clustered.filter(F.struct(*key) != F.col("first")).select(*key)
        ),
        key,
        "left_anti",
    )


def find_connecting_links(
    fingerprints: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return links (`a`, `b`) that give the same connected components as all pairs within `radius` would.

    `fingerprints` must be a materialized table of distinct `fingerprint` values.
    """
    if not 0 <= radius <= 6 or tree_size < 1:
        raise ValueError("radius must be from 0 to 6, and tree_size positive")
    members = (
        _assign_shards(fingerprints, radius, tree_size)
        .groupBy("shard", "tree")
        .agg(F.collect_list("fingerprint").alias("own"))
    )
    serialized_trees = map_batches(
        members, _build_trees, "shard bigint, tree bigint, values binary, edges binary"
    )
    trees = materialize(serialized_trees)
    # Query each tree's fingerprints against that tree and all earlier trees in the shard.
    queries = trees.select(
        "shard", F.col("values").alias("queries"), F.col("tree").alias("home")
    )
    queries = spread(
        queries.withColumn("tree", F.explode(F.sequence(F.lit(0), "home"))),
        "shard",
        "home",
        "tree",
    )
    tree_lookup = broadcast_if_small(
        trees, F.octet_length("values") + F.octet_length("edges")
    )
    searches = join_lookup(
        queries, tree_lookup, key_from_names("shard", "tree"), "inner"
    ).select("queries", "values", "edges")
    return map_batches(searches, partial(_search_trees, radius), "a bigint, b bigint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def build_shingle(words: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(shingle_words))
        )

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.least(
            F.size(words), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        return F.transform(
            index_range(num_shingles),
            lambda start: F.xxhash64(build_shingle(words, start)),
        )

    hashes = let(
        matches(ascii_lower(null_to_empty("text")), WORD_PATTERN), hash_shingles
    )
    hashed_docs = docs.select(*alias_columns(document_key()), hashes.alias("hashes"))
    return map_batches(
        hashed_docs,
        _simhash_batch,
        "doc_id bigint, text_hash bigint, fingerprint bigint",
    )


def _simhash_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    hash_bytes = batch["hashes"].values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = batch["hashes"].offsets.to_numpy()
    bit_counts = np.zeros((batch.num_rows, 64), np.int64)
    for doc_bit_counts, start, stop in zip(
        bit_counts, offsets.tolist(), offsets[1:].tolist()
    ):
        for chunk_start in range(start, stop, _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hash_bytes[chunk_start : min(chunk_start + _VOTE_BATCH_SIZE, stop)]
            ).reshape(-1, 64)
            doc_bit_counts += bits.sum(axis=0, dtype=np.uint16)
    yield batch["doc_id"], batch["text_hash"], np.packbits(
        2 * bit_counts > np.diff(offsets)[:, None]
    ).view(np.int64)


def _find_components(
    fingerprints: DataFrame, doc_key: Column, radius: int, tree_size: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the smallest `doc_key` in its connected component as `first`."""

    def compute() -> DataFrame:
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
        )
        links = find_connecting_links(distinct, radius, tree_size)
        labelled = materialize(
            merge_connected_components(
                distinct.withColumn("label", F.col("fingerprint")), "label", links
            )
        )
        representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
        return join_lookup(labelled, representatives, key_from_names("label")).select(
            "fingerprint", "first"
        )

    return materialize_with_cleanup(fingerprints.sparkSession, compute)


def _assign_shards(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Return one row per fingerprint and mask, assigned to a `shard` by its masked bits and to a `tree` within it."""
    shards_per_mask = fingerprints.count() // SHARD_SIZE + 1
    masks = block_masks(radius, shards_per_mask)
    masked_bits = (F.col("fingerprint").bitwiseAND(mask) for mask in masks)
    shard_ids = (
        F.pmod(F.xxhash64(bits), F.lit(shards_per_mask)) * len(masks) + i
        for i, bits in enumerate(masked_bits)
    )
    sharded = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    oversized_shards = (
        sharded.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_size).alias("trees"))
        .filter("trees > 1")
    )
    tree_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1)))
    return join_lookup(
        sharded, materialize_lookup(oversized_shards), key_from_names("shard")
    ).select("shard", tree_id.alias("tree"), "fingerprint")


def _build_trees(batch: pa.RecordBatch) -> Iterator[tuple]:
    trees = [
        BKTree.build(fingerprints.values.to_numpy().view(np.uint64))
        for fingerprints in batch["own"]
    ]
    yield batch["shard"], batch["tree"], *zip(
        *((tree.values.tobytes(), tree.edges.tobytes()) for tree in trees)
    )


def _search_trees(radius: int, batch: pa.RecordBatch) -> Iterator[tuple]:
    links = []
    for queries, values, edges in zip(*batch.columns):
        tree = BKTree(
            np.frombuffer(values.as_py(), np.uint64),
            np.frombuffer(edges.as_py(), np.int64),
        )
        links.append(
            _find_spanning_links(
                tree, np.frombuffer(queries.as_py(), np.uint64), radius
            )
        )
    yield tuple(np.hstack(links).view(np.int64))


def _find_spanning_links(tree: BKTree, queries: np.ndarray, radius: int) -> np.ndarray:
    """Return links that connect all matches, as a 2 x N array of fingerprints.

    Uses union-find to emit at most one link per query and per tree node, regardless of how many pairs match.
    """
    fingerprints = np.append(tree.values, queries)
    parents = np.arange(len(fingerprints))
    for query_indices, node_indices in tree.search(queries, radius):
        is_different = queries[query_indices] != tree.values[node_indices]
        pairs = np.stack(
            [len(tree.values) + query_indices[is_different], node_indices[is_different]]
        )
        while (pairs := pairs[:, parents[pairs[0]] != parents[pairs[1]]]).size:
            np.minimum.at(
                parents, parents[pairs].max(axis=0), parents[pairs].min(axis=0)
            )
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
    links = np.stack([fingerprints, fingerprints[parents]])
    return links[:, links[0] != links[1]]
