"""Connected components by iterative graph contraction, using only DataFrame operations.

Each iteration relabels every node with its minimum neighbour, itself included, and drops the resulting self-loops.
The first iteration orders nodes by value, which collapses star graphs immediately. Later ones use a reseeded hash,
which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). Each iteration is materialized to the shared directory, and a node's edges are aggregated before the shuffle.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.lookups import join_lookup, materialize_lookup
from reeltally.sources.scratch import materialize


def merge_connected_components(
    df: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Replace each value of `column` with its component's label. `edges` has integer columns `a` and `b`.

    The label is one of the values in the component. Values without edges are unchanged. Only values with edges take
    part in the iterations, so `df` is joined once regardless of how many are needed.
    """
    edges = _materialize_edges(edges)
    if edges.isEmpty():
        return df
    nodes = (
        edges.select(F.explode(F.array("a", "b")).alias("value"))
        .distinct()
        .withColumn("name", F.col("value"))
    )
    for iteration in count():
        labels = materialize_lookup(_find_min_neighbours(edges, iteration))
        nodes = _relabel_nodes(nodes, "name", labels)
        edges = _materialize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        )
        if edges.isEmpty():
            return _relabel_nodes(
                df,
                column,
                materialize_lookup(
                    nodes.filter("value != name").toDF("node", "new_name")
                ),
            )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    endpoint = F.explode(F.array("a", "b"))
    neighbours = edges.withColumn("node", endpoint).withColumn("neighbour", endpoint)
    order = (
        F.xxhash64("neighbour", F.lit(iteration)) if iteration else F.col("neighbour")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("neighbour", order).alias("new_name")
    )
    return min_neighbours.filter(F.col("node") != F.col("new_name"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = join_lookup(df, labels, {"node": F.col(column)})
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
