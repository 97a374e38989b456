"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallychain.graph.numbering import add_reverse_edges, relabel_endpoints
from tallychain.operators.joins import skew_join
from tallychain.storage.scratch import IterationCheckpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` with the minimum vertex of its ``component``, ignoring self-loops.

    Vertices with no edge to another vertex are omitted.

    In each iteration, every vertex gets a random rank and selects its lowest-ranked neighbour. It is
    relabelled as that neighbour or that neighbour's selection, whichever ranks lower, and vertices
    with the same label are merged. A star contracts in one step and even a path shrinks by a
    constant factor, so few iterations are needed and each is cheaper than the last.
    """
    checkpoint = IterationCheckpoint()
    remaining_edges = checkpoint.save(to_undirected(edges))
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        mappings.append(_choose_leaders(remaining_edges, seed=len(mappings)))
        remaining_edges = checkpoint.save(
            to_undirected(relabel_endpoints(remaining_edges, mappings[-1]))
        )

    leaders = compose_merges(mappings)
    component_labels = leaders.groupBy("leader").agg(F.min("vertex").alias("component"))
    return skew_join(leaders, component_labels, ["leader"]).select(
        "vertex", "component"
    )


def compose_merges(mappings: list[DataFrame]) -> DataFrame:
    """Compose materialized ``(vertex, leader)`` mappings, each merging the previous one's leaders.

    Working backwards from the smallest table means the largest is joined only once.
    """
    *earlier_mappings, leaders = mappings
    for mapping in reversed(earlier_mappings):
        joined_df = skew_join(
            mapping, leaders.toDF("leader", "final"), ["leader"], "left"
        )
        leaders = materialize(
            joined_df.select("vertex", coalesce("final", "leader").alias("leader"))
        )
    return leaders


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, dropping self-loops."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("lot"), col(col_name).alias("vertex")
        )

    min_neighbours = materialize(
        add_reverse_edges(edges)
        .groupBy(col("src").alias("vertex"))
        .agg(F.min(hash_rank("dst"))["vertex"].alias("pick"))
    )
    leader = least(hash_rank("pick"), hash_rank("next_pick"))["vertex"]
    two_hop_df = skew_join(
        min_neighbours, min_neighbours.toDF("pick", "next_pick"), ["pick"]
    )
    return materialize(two_hop_df.select("vertex", leader.alias("leader")))
