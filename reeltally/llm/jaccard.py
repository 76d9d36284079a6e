"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. Prefix filtering: under a global shingle order, the prefixes of two similar sets have a known minimum overlap.
   Spark computes the posting list lengths of those prefixes. Each node prunes its longest lists, one fewer than that
   overlap, so boilerplate phrases are skipped while similar nodes still share at least one list.
3. Posting lists with the same minimum node form a block. A task indexes the block's full shingle sets and runs the
   T-occurrence search from `divide_skip` on them.
4. A block too large for one task is pruned of nodes that overlap too little with the rest, then searched in chunks.
   Only nodes left outside its largest component are compared with every chunk.

No similar pair is missed at any scale, and grouping never expands duplicates into all their pairs. Shingles are
compared by length and a 56-bit hash, and full sets by a 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reeltally.llm.components import merge_connected_components
from reeltally.llm.divide_skip import connect_similar, similar_pairs
from reeltally.llm.expressions import index_range
from reeltally.llm.lookups import (
    join_lookup,
    key_from_names,
    document_key,
    materialize_lookup,
    alias_columns,
)
from reeltally.llm.workers import map_rows
from reeltally.sources.scratch import materialize_with_cleanup, materialize

# Extend the prefix by this percentage of the set size, so that correspondingly more posting lists can be pruned.
_SLACK_PERCENT = 8
# Per-node overhead, in shingles, used when sizing chunks. It also bounds the number of nodes per chunk.
_NODE_COST = 1000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `min_percent`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words yields a single shingle.
    A task searches about one to two times `chunk_shingles` shingles at once; this does not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    chunk_shingles: int = 1_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the distinct shingles as sorted integers. Longer shingles sort first because they are rarer."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.int64)
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes[:count]
        for offset in range(1, width):
            hashes = (
                hashes ^ (hashes >> np.uint64(31))
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + count]
        lengths = np.convolve(
            np.fromiter(map(len, words), np.int64, len(words)),
            np.ones(width, np.int64),
            "valid",
        )
        sorted_shingles = np.sort(
            (-np.minimum(lengths, 127) << 56) | (hashes >> np.uint64(8)).view(np.int64)
        )
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    def profile(self, text: str | None) -> tuple[int, bytes, np.ndarray, int]:
        """Return the shingle set's size, digest, prefix and minimum prefix overlap with any matching set."""
        shingles = self.shingles(text)
        size = len(shingles)
        min_overlap = -(-size * self.min_percent // 100)
        prefix = shingles[: size - min_overlap + 1 + size * _SLACK_PERCENT // 100]
        return (
            size,
            xxh3_128_digest(shingles.tobytes()),
            prefix,
            1 + min_overlap * _SLACK_PERCENT // 100,
        )


class JoinResult(NamedTuple):
    """`members` maps each `doc_id` to its `representative`, the smallest id with the same shingle set.

    `links` has one row per matching pair of representatives: `left_id`, `right_id`, `overlap` and `similarity`.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JoinResult:
    """Find all matching pairs of distinct shingle sets. Edge cases are handled as in `near_duplicate_groups`.

    Near-duplicates of one text can produce quadratically many pairs. Prefer that function if you only need groups.
    """
    doc_nodes, search = _prepare_search(docs, similarity)
    representatives = doc_nodes.groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("size")
    )
    nodes = materialize(representatives)
    pairs = search.pairs()
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            nodes.toDF("node", f"id_{side}", f"size_{side}"),
            {"node": F.col(side)},
        )
    ids = F.sort_array(F.array("id_a", "id_b"))
    jaccard = F.col("overlap") / (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    return JoinResult(
        join_lookup(doc_nodes, nodes, key_from_names("node")).select(
            "doc_id", F.col("id").alias("representative")
        ),
        pairs.select(
            ids[0].alias("left_id"),
            ids[1].alias("right_id"),
            "overlap",
            jaccard.alias("similarity"),
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the document's connected component, and is null only if all its ids
    are null. The threshold is inclusive. Null or blank text has an empty shingle set and matches nothing, and long
    text is never truncated. Repeated rows are treated as duplicates of each other. Empty input gives empty output.
    """
    labelled = materialize_with_cleanup(
        docs.sparkSession, lambda: _label_components(docs, similarity)
    )
    groups = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_lookup(labelled, groups, key_from_names("label")).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per group from `near_duplicate_groups`: the one with the smallest id, nulls last."""
    key = document_key()
    labelled = materialize_with_cleanup(
        docs.sparkSession, lambda: _label_components(docs, similarity)
    )
    key_counts = labelled.groupBy("label", *key).agg(F.count("*").alias("rows"))
    sort_key = F.struct(F.col("doc_id").isNull(), *key)
    ranked = join_lookup(
        key_counts,
        key_counts.groupBy("label").agg(F.min(sort_key).alias("best")),
        key_from_names("label"),
    )
    flagged = ranked.select(*key, "rows", (sort_key == F.col("best")).alias("stays"))
    affected_keys = materialize_lookup(
        flagged.filter(~F.col("stays") | (F.col("rows") > 1))
    )
    unique_docs = join_lookup(docs, affected_keys, key, "left_anti")
    repeated_keys = affected_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(docs, repeated_keys, key, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _label_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `n_shingles` and a `label` that uniquely identifies its connected component."""
    doc_nodes, search = _prepare_search(docs, similarity)
    return join_lookup(
        doc_nodes, search.components(), key_from_names("node")
    ).withColumn("label", F.coalesce("label", "node"))


def _prepare_search(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, _TiledSearch]:
    """Return each row's key, `n_shingles` and `node`, along with the similarity search over those nodes."""
    key = document_key()
    keyed = docs.select(*alias_columns(key), "text")
    profile_schema = (
        "n_shingles bigint, digest binary, prefix array<bigint>, certain int"
    )
    profiled = map_rows(keyed, similarity.profile, ["text"], profile_schema)
    profiles = materialize(profiled.withColumn("node", F.monotonically_increasing_id()))

    digests = (
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("node").alias("label"), _has_multiple_rows())
    )
    exact_matches = join_lookup(
        profiles.select("node", "digest"),
        digests.filter("many").drop("many"),
        key_from_names("digest"),
        "inner",
    )
    duplicates = materialize_lookup(
        exact_matches.filter(F.col("node") != F.col("label")).select("node", "label")
    )
    members = materialize(
        _assign_blocks(
            join_lookup(profiles, duplicates, key_from_names("node"), "left_anti")
        )
    )

    candidate_keys = materialize_lookup(
        join_lookup(
            profiles.select(*key, "node"), members, key_from_names("node"), "left_semi"
        )
    )
    texts = materialize(
        join_lookup(keyed, candidate_keys, key_from_names(*key), "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    doc_nodes = join_lookup(
        profiles.select(*key, "n_shingles", "node"), duplicates, key_from_names("node")
    )
    doc_nodes = doc_nodes.select(
        *key, "n_shingles", F.coalesce("label", "node").alias("node")
    )
    return doc_nodes, _TiledSearch(members, texts, similarity)


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return `block`, `node` and `n_shingles` rows such that any two matching nodes share a block.

    Every node ranks posting lists in the same order, by length and shingle. Two matching nodes share at least
    `certain` lists, so neither node prunes the shared list that ranks last.
    """
    postings = profiles.select("node", "certain", F.explode("prefix").alias("shingle"))
    list_lengths = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    shared_postings = join_lookup(
        postings, list_lengths, key_from_names("shingle"), "inner"
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("length"), "shingle")
    )
    retained_postings = materialize(
        shared_postings.withColumn("rank", rank)
        .filter("rank >= certain")
        .select("node", "shingle")
    )
    blocks = (
        retained_postings.groupBy("shingle")
        .agg(F.min("node").alias("block"), _has_multiple_rows())
        .filter("many")
        .drop("many")
    )
    members = (
        join_lookup(retained_postings, blocks, key_from_names("shingle"), "inner")
        .select("block", "node")
        .distinct()
    )
    return members.join(profiles.select("node", "n_shingles"), "node")


@dataclass(frozen=True)
class _TiledSearch:
    """Similarity search over the `texts` of each block in `members`, split into tiles that each fit in one task."""

    members: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig

    def components(self) -> DataFrame:
        """Return a connected component `label` for each candidate `node`."""
        tiles, oversized_members = self._split()
        if oversized_members is not None:
            # Chunks from two independent hash seeds overlap, which connects a large group of near-duplicates.
            for seed in (0, 1):
                tiles = tiles.union(
                    oversized_members.select(
                        "block",
                        "node",
                        _tile_id(F.lit(seed), _chunk_id("chunks", seed)),
                    )
                )
        tiles = tiles.withColumn("label", F.col("node"))
        labels = self._merge(tiles.select("node", "label").distinct(), tiles)
        if oversized_members is not None:
            labels = self._merge(
                labels,
                self._stray_tiles(
                    join_lookup(oversized_members, labels, key_from_names("node"))
                ),
            )
        return labels

    def pairs(self) -> DataFrame:
        """Return all matching nodes `a` and `b` with their `overlap`. Oversized blocks compare all chunk pairs."""
        tiles, oversized_members = self._split()
        if oversized_members is not None:
            chunk_ids = (_chunk_id("chunks", 0), F.col("other"))
            replicated = oversized_members.withColumn(
                "other", F.explode(index_range(F.col("chunks")))
            )
            tiles = tiles.union(
                replicated.select(
                    "block",
                    "node",
                    _tile_id(F.least(*chunk_ids), F.greatest(*chunk_ids)),
                )
            )
        return self._run(
            similar_pairs, tiles.withColumn("label", F.col("node")), "a", "b", "overlap"
        ).distinct()

    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return one tile per block that fits in a task, and any oversized blocks' members with a `chunks` count."""
        oversized_blocks = materialize_lookup(
            self._chunk_counts(self.members, "chunks").filter(F.col("chunks") > 1)
        )
        regular_members, oversized_members = (
            join_lookup(self.members, oversized_blocks, key_from_names("block"), how)
            for how in ("left_anti", "left_semi")
        )
        tiles = regular_members.select("block", "node", _tile_id(F.lit(0), F.lit(0)))
        if oversized_blocks.isEmpty():
            return tiles, None
        oversized_members = self._hopeful(oversized_members)
        return tiles, materialize(
            join_lookup(
                oversized_members,
                self._chunk_counts(oversized_members, "chunks"),
                key_from_names("block"),
            )
        )

    def _merge(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        return materialize_lookup(
            merge_connected_components(
                labels, "label", self._run(connect_similar, tiles, "a", "b")
            )
        )

    def _chunk_counts(self, members: DataFrame, output_col: str) -> DataFrame:
        num_chunks = F.ceil(
            F.sum(F.col("n_shingles") + _NODE_COST) / self.similarity.chunk_shingles
        )
        return members.groupBy("block").agg(
            F.least(num_chunks, F.count("*")).cast("int").alias(output_col)
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot reach the threshold because too many of their shingles are unique in the block."""
        to_shingles = self.similarity.shingles
        texts = join_lookup(
            self.texts,
            materialize_lookup(members.select("node", "block")),
            key_from_names("node"),
            "inner",
        )
        shingle_sets = map_rows(
            texts, lambda text: (to_shingles(text),), ["text"], "shingles array<bigint>"
        )
        postings = shingle_sets.select(
            "block", "node", F.explode("shingles").alias("shingle")
        )
        singletons = (
            postings.groupBy("block", "shingle")
            .agg(F.min("node").alias("node"), _has_multiple_rows())
            .filter("NOT many")
        )
        with_counts = join_lookup(
            members,
            singletons.groupBy("block", "node").agg(F.count("*").alias("lone")),
            key_from_names("block", "node"),
        )
        scaled_limit = (100 - self.similarity.min_percent) * F.col("n_shingles")
        return materialize(
            with_counts.filter(100 * F.zeroifnull("lone") <= scaled_limit).drop("lone")
        )

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that compare each node outside its block's largest component with every node in the block."""
        component_sizes = members.groupBy("block", "label").count()
        largest_components = component_sizes.groupBy("block").agg(
            F.max(F.struct("count", "label"))["label"].alias("main")
        )
        outliers = materialize(
            join_lookup(members, largest_components, key_from_names("block")).filter(
                F.col("label") != F.col("main")
            )
        )
        chunk_counts = materialize_lookup(self._chunk_counts(outliers, "stray_chunks"))
        outliers, all_members = (
            join_lookup(df, chunk_counts, key_from_names("block"), "inner")
            for df in (outliers, members)
        )
        replicated_outliers = outliers.withColumn(
            "each", F.explode(index_range(F.col("chunks")))
        )
        replicated_members = all_members.withColumn(
            "each", F.explode(index_range(F.col("stray_chunks")))
        )
        return replicated_outliers.select(
            "block",
            "node",
            "label",
            _tile_id(_chunk_id("stray_chunks", 2), F.col("each")),
        ).union(
            replicated_members.select(
                "block",
                "node",
                "label",
                _tile_id(F.col("each"), _chunk_id("chunks", 0)),
            )
        )

    def _run(
        self, join_fn: Callable[..., set[tuple]], tiles: DataFrame, *columns: str
    ) -> DataFrame:
        """Apply a `divide_skip` join function to the labelled nodes of each tile."""
        similarity = self.similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            shingle_sets = [
                similarity.shingles(text) for text in tile["text"].to_pylist()
            ]
            edges = sorted(
                join_fn(shingle_sets, tile["label"].to_numpy(), similarity.min_percent)
            )
            return pa.table(
                dict(
                    zip(columns, np.array(edges, np.int64).reshape(-1, len(columns)).T)
                )
            )

        tile_texts = join_lookup(
            self.texts, materialize_lookup(tiles), key_from_names("node"), "inner"
        ).drop("node")
        # Near-duplicates compress so well that AQE, which coalesces by byte size, would put all tiles in one task.
        num_partitions = int(
            tile_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = tile_texts.repartition(num_partitions, "block", "tile")
        return repartitioned.groupBy("block", "tile").applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in columns)
        )


def _has_multiple_rows() -> Column:
    return (F.count("*") > 1).alias("many")


def _chunk_id(count_col: str, seed: int) -> Column:
    return F.pmod(F.hash("node", F.lit(seed)), F.col(count_col))


def _tile_id(row: Column, column: Column) -> Column:
    return (F.shiftleft(row.cast("bigint"), 32) + column).alias("tile")
