"""Strongly connected components: maximal sets of mutually reachable vertices.

Each iteration trims edges that cannot be on a cycle, then uses reachability labels (Yan et al.
2014) to extract complete components and split the remaining graph, until no edges remain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when, xxhash64

from tallychain.graph.numbering import (
    add_reverse_edges,
    index_vertices,
    relabel_endpoints,
)
from tallychain.operators.joins import repeated_join, skew_join
from tallychain.storage.scratch import IterationCheckpoint, materialize

# Trimming a chain takes one iteration per edge, while label propagation needs only a few. Stop
# trimming once an iteration retains more than this fraction of the edges. Results are unaffected.
_SLOW_TRIM_RATIO = 0.9


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` on a cycle with its ``component`` identifier.

    ``edges`` must be materialized and contain no self-loops.
    """
    graph = index_vertices(edges.select("src", "dst"), cyclic_only=True)
    remaining_edges = _trim_edges(graph.edges)
    components = []
    while not components or not remaining_edges.isEmpty():
        new_components, unresolved_edges = _split_components(
            remaining_edges, seed=len(components)
        )
        components.append(new_components)
        remaining_edges = _trim_edges(unresolved_edges)
    members = reduce(DataFrame.union, components)
    return members.join(graph.vertices, "id").select("vertex", "component")


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edges or whose destination has no outgoing edges."""
    checkpoint = IterationCheckpoint()
    previous_count = float("inf")
    edge_count = edges.count()
    while 0 < edge_count <= _SLOW_TRIM_RATIO * previous_count:
        trimmed = edges
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            vertex_ids = edges.select(col(opposite).alias(endpoint)).distinct()
            trimmed = skew_join(
                trimmed, vertex_ids, [endpoint], "left_semi", sample_from=edges
            )
        edges = checkpoint.save(trimmed.select("src", "dst"))
        previous_count = edge_count
        edge_count = edges.count()
    return edges


def _split_components(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return resolved components as ``(id, component)`` and remaining edges that may be on cycles.

    Each vertex is labelled with the minimum hash of its ancestors and of its descendants. All
    members of a component share both labels, so an edge whose endpoint labels differ is not on a
    cycle. If a vertex's two labels are equal, it is in the component of the vertex with that hash.
    """
    # For a fixed seed, this hash is collision-free on 64-bit ids.
    hashed_edges = edges.select(
        *(xxhash64(lit(seed), endpoint).alias(endpoint) for endpoint in ("src", "dst")),
        struct("src", "dst").alias("ids"),
    )
    is_forward = col("forward")
    min_label = col("lowest")
    label = struct(
        F.min(when(is_forward, min_label)).alias("upstream"),
        F.min(when(~is_forward, min_label)).alias("downstream"),
    )
    arcs = materialize(add_reverse_edges(hashed_edges.drop("ids")))
    labels = materialize(
        _propagate_min_labels(arcs).groupBy("src").agg(label.alias("label"))
    )
    matched_edges = materialize(
        relabel_endpoints(hashed_edges, labels)
        .filter(col("src") == col("dst"))
        .select("ids.*", col("src").alias("label"))
    )
    is_resolved = col("label.upstream") == col("label.downstream")
    component = struct(lit(seed).alias("seed"), "label.upstream")
    members = (
        matched_edges.filter(is_resolved)
        .select("src", component)
        .distinct()
        .toDF("id", "component")
    )
    return members, matched_edges.filter(~is_resolved).select("src", "dst")


def _propagate_min_labels(arcs: DataFrame) -> DataFrame:
    """Find the ``lowest`` vertex that reaches each vertex (``src``) per direction (``forward``).

    In addition to its neighbours' labels, a vertex takes its label's label (pointer jumping), so
    a long cycle converges in a logarithmic number of iterations.
    """
    join_keys = ["forward", "src"]
    checkpoint = IterationCheckpoint()
    labels = checkpoint.save(
        arcs.select("src")
        .distinct()
        .select(explode(lit([True, False])).alias("forward"), "src")
        .withColumns({"lowest": col("src"), "changed": lit(True)})
    )
    with repeated_join(arcs, join_keys) as adjacency:
        while not (changed := labels.filter("changed")).isEmpty():
            pointers = labels.select("forward", "lowest", "src").toDF(*join_keys, "dst")
            messages = adjacency.join(changed).unionByName(
                skew_join(pointers, labels, join_keys)
            )
            labels = checkpoint.save(
                labels.select(*join_keys, "lowest", col("lowest").alias("before"))
                .union(messages.select("forward", "dst", "lowest", lit(None)))
                .groupBy(*join_keys)
                .agg(
                    F.min("lowest").alias("lowest"),
                    (F.min("lowest") < F.min("before")).alias("changed"),
                )
            )
    return labels
