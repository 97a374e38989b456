"""Forest traversal by pointer doubling: a depth of d takes log2(d) iterations.

A forest is an acyclic ``(node, parent)`` table in which roots have a null parent and every non-null
parent also appears as a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallychain.operators.joins import skew_join
from tallychain.storage.scratch import IterationCheckpoint

# Enough for a path of 2**48 nodes; reaching this limit indicates a cycle.
_MAX_DOUBLINGS = 48


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and its ``depth`` from that root."""
    checkpoint = IterationCheckpoint()
    pointers = checkpoint.save(
        forest.select(
            "node",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("long").alias("depth"),
            col("parent").isNull().alias("arrived"),
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        unresolved_df = pointers.filter(~col("arrived")).drop("arrived")
        if unresolved_df.isEmpty():
            return pointers.drop("arrived")
        next_hops = pointers.toDF("root", "further_root", "further_depth", "arrived")
        doubled_df = skew_join(unresolved_df, next_hops, ["root"]).select(
            "node", "further_root", col("depth") + col("further_depth"), "arrived"
        )
        pointers = checkpoint.save(
            pointers.filter("arrived").union(doubled_df).hint("rebalance")
        )
    raise ValueError("the parent links hold a cycle")


def find_ancestors(forest: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the given nodes and all their ancestors, deduplicated, in the ``node`` column."""
    checkpoint = IterationCheckpoint()
    pointers = checkpoint.save(
        _mark_nodes(forest.withColumn("marked", lit(False)), nodes)
    )
    while not pointers.filter("newly_marked").isEmpty():
        next_hops = pointers.select(
            col("node").alias("parent"), col("parent").alias("further")
        )
        active_df = pointers.filter(col("parent").isNotNull())
        doubled_df = skew_join(active_df, next_hops, ["parent"]).select(
            "node", "further", "marked"
        )
        finished_df = pointers.filter(col("parent").isNull()).select(
            "node", "parent", "marked"
        )
        ancestors = active_df.filter("marked").select(col("parent").alias("node"))
        pointers = checkpoint.save(
            _mark_nodes(finished_df.union(doubled_df), ancestors).hint("rebalance")
        )
    return pointers.filter("marked").select("node")


def _mark_nodes(pointers: DataFrame, nodes: DataFrame) -> DataFrame:
    is_matched = col("hit").isNotNull()
    return pointers.join(
        nodes.distinct().withColumn("hit", lit(True)), "node", "left"
    ).select(
        "node",
        "parent",
        (is_matched | col("marked")).alias("marked"),
        (is_matched & ~col("marked")).alias("newly_marked"),
    )
