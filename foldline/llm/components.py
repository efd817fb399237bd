"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.operators.joins import get_broadcast_limit
from foldline.runtime import materialize

_EDGES_PER_TASK = 500_000
# Each edge has two nodes, and each node takes about 48 bytes in a hash table.
_BYTES_PER_EDGE = 2 * 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component, given edges ``a`` to ``b``.

    Each iteration hooks every node to its smallest neighbor, flattens the resulting trees by pointer jumping, and
    contracts them. The number of iterations and jumps is logarithmic. Edges of high-degree nodes are reduced by
    partial aggregation rather than collected, and every iteration is checkpointed.
    """
    edges = materialize(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    n_edges = edges.count()
    n_partitions = max(math.ceil(n_edges / _EDGES_PER_TASK), 1)
    can_broadcast = n_edges * _BYTES_PER_EDGE <= get_broadcast_limit(edges.sparkSession)

    def relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
        """Replace each id in ``column`` with its parent, if any; ``moved`` flags the rows that had one."""
        targets = parents.select(
            F.col("node").alias(column), F.col("root").alias("target")
        )
        joined = df.join(
            F.broadcast(targets) if can_broadcast else targets, column, "left"
        )
        updates = {
            column: F.coalesce("target", column),
            "moved": F.col("target").isNotNull(),
        }
        return joined.withColumns(updates).drop("target")

    def persist(df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(n_partitions))

    edges = edges.coalesce(n_partitions)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while n_edges:
        trees = persist(
            edges.groupBy(F.greatest("a", "b").alias("node")).agg(
                F.min(F.least("a", "b")).alias("root")
            )
        )
        while (
            not (trees := persist(relabel(trees, "root", trees)))
            .filter("moved")
            .isEmpty()
        ):
            pass
        roots = persist(
            relabel(roots, "root", trees).unionByName(trees).select("node", "root")
        )
        contracted = relabel(relabel(edges, "a", trees), "b", trees).filter(
            F.col("a") != F.col("b")
        )
        edges = persist(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        n_edges = edges.count()
    return roots
