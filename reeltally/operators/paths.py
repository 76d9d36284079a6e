"""Single-source shortest path lengths for many independent graphs, any of which may be very large."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import first_by
from reeltally.sources.scratch import materialize_with_cleanup, materialize

START_NODE = ""

# Each iteration of the single-row BFS scans all remaining edges, so it is only suitable for small graphs.
EDGES_PER_TASK = 2_000


def compute_shortest_path_lengths(
    edges_df: DataFrame, graph: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `graph` columns, `node` and distance in `steps` for every node reachable from `START_NODE`.

    Args:
        edges_df: The non-null `graph` columns, the string node IDs `source` and `target`, and `found_at`, when the
            edge was first seen. Cycles are allowed. It is read several times, so it should be cheap to read.
        edges_per_task: A graph with at most this many edges is searched within one row. Larger graphs are
            distributed across the cluster. The result is the same either way.
    """
    edges_df = edges_df.where(
        (F.col("target") != START_NODE) & (F.col("target") != F.col("source"))
    )
    large_graphs_df = (
        edges_df.groupBy(*graph)
        .count()
        .where(F.col("count") > edges_per_task)
        .select(*graph)
    )
    if large_graphs_df.isEmpty():
        return _run_bfs_per_graph(edges_df, graph)
    small_edges_df, large_edges_df = (
        join_skewed(edges_df, large_graphs_df, graph, how)
        for how in ("left_anti", "left_semi")
    )
    large_paths_df = materialize_with_cleanup(
        edges_df.sparkSession,
        lambda: _relax_spanning_trees(materialize(large_edges_df), graph),
    )
    return _run_bfs_per_graph(small_edges_df, graph).unionByName(large_paths_df)


def _run_bfs_per_graph(edges_df: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Run a breadth-first search as a fold over each graph's edges. The edge count bounds the path length."""

    def make_state(layers: Column, remaining_edges: Column) -> Column:
        return F.struct(layers.alias("layers"), remaining_edges.alias("unused"))

    def expand_frontier(state: Column, _: Column) -> Column:
        def append_layer(layer: Column) -> Column:
            remaining_edges = F.filter(
                state.unused, lambda edge: ~F.array_contains(layer, edge.target)
            )
            return make_state(F.array_append(state.layers, layer), remaining_edges)

        frontier = F.element_at(state.layers, -1)
        next_frontier = F.array_distinct(
            F.filter(
                state.unused, lambda edge: F.array_contains(frontier, edge.source)
            ).target
        )
        return F.when(F.size(frontier) == 0, state).otherwise(
            F.transform(F.array(next_frontier), append_layer)[0]
        )

    edge_lists_df = edges_df.groupBy(*graph).agg(
        F.collect_list(F.struct("source", "target")).alias("links")
    )
    layers = F.aggregate(
        "links",
        make_state(F.array(F.array(F.lit(START_NODE))), F.col("links")),
        expand_frontier,
    ).layers
    layers_df = edge_lists_df.select(
        *graph, F.posexplode(layers).alias("steps", "layer")
    ).where(F.col("steps") > 0)
    return layers_df.select(
        *graph, F.explode("layer").alias("node"), F.col("steps").cast("bigint")
    )


def _relax_spanning_trees(edges_df: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Assign each node a parent, then compute depths and relax edges until no distance improves.

    A crawl can only follow a link after seeing it, so trees built from the earliest edges need few iterations.
    """
    node_key = [*graph, "node"]
    in_edges_df = edges_df.select(
        *graph,
        F.col("target").alias("node"),
        F.col("source").alias("ancestor"),
        "found_at",
    )
    parents = materialize(first_by(in_edges_df, node_key, ["found_at"]))
    while True:
        depths_df = materialize_with_cleanup(
            edges_df.sparkSession, partial(_compute_depths, parents, graph)
        )
        ancestor_depths_df = depths_df.select(
            *graph, F.col("node").alias("ancestor"), (F.col("steps") + 1).alias("offer")
        )
        candidates_df = (
            join_skewed(in_edges_df, ancestor_depths_df, [*graph, "ancestor"], "left")
            .withColumn(
                "offer",
                F.when(F.col("ancestor") == START_NODE, 1).otherwise(F.col("offer")),
            )
            .dropna(subset="offer")
        )
        updates_df = materialize(
            first_by(candidates_df, node_key, ["offer"])
            .join(depths_df, node_key, "left")
            .where(F.col("steps").isNull() | (F.col("offer") < F.col("steps")))
            .select(*in_edges_df.columns)
        )
        if updates_df.isEmpty():
            return depths_df
        parents = materialize(
            parents.join(updates_df, node_key, "left_anti").unionByName(updates_df)
        )


def _compute_depths(parents: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Compute the depth of every node under `START_NODE` by pointer jumping. Each pass doubles the jump length."""
    reached_root = F.col("ancestor") == START_NODE
    jumps_df = materialize(_compress_paths_in_batches(parents, graph))
    prev_resolved_count = 0
    while True:
        resolved_count, total_count = jumps_df.agg(
            F.count_if(reached_root), F.count("*")
        ).first()
        if resolved_count in (prev_resolved_count, total_count):
            return jumps_df.where(reached_root).drop("ancestor")
        next_jumps_df = jumps_df.select(
            *graph,
            F.col("node").alias("ancestor"),
            F.col("ancestor").alias("next"),
            F.col("steps").alias("further"),
        )
        doubled_df = join_skewed(
            jumps_df.where(~reached_root), next_jumps_df, [*graph, "ancestor"]
        ).select(
            *graph,
            "node",
            F.col("next").alias("ancestor"),
            (F.col("steps") + F.col("further")).alias("steps"),
        )
        jumps_df = materialize(jumps_df.where(reached_root).unionByName(doubled_df))
        prev_resolved_count = resolved_count


def _compress_paths_in_batches(parents: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Apply path compression within each Arrow batch. In crawl order, this avoids most pointer jumping passes."""

    def compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, ancestors = (
                pd.MultiIndex.from_frame(batch[[*graph, column]])
                for column in ("node", "ancestor")
            )
            parent_idx = nodes.get_indexer(ancestors)
            row_idx = np.arange(len(batch))
            root_idx = np.where(parent_idx >= 0, parent_idx, row_idx)
            hops = (parent_idx >= 0).astype(np.int64)
            for _ in range(len(batch).bit_length()):
                root_idx, hops = root_idx[root_idx], hops + hops[root_idx]
            yield batch.assign(
                ancestor=batch["ancestor"].to_numpy()[root_idx], steps=hops + 1
            )

    sort_keys = [*graph, "found_at", "node"]
    sorted_df = (
        parents.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("found_at")
    )
    return sorted_df.mapInPandas(
        compress_paths, sorted_df.withColumn("steps", F.lit(0).cast("bigint")).schema
    )
