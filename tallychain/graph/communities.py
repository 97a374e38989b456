"""Modularity-based community detection using a parallel Louvain method (Blondel et al. 2008)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallychain.graph.components import compose_merges
from tallychain.graph.numbering import (
    add_reverse_edges,
    index_vertices,
    relabel_endpoints,
)
from tallychain.operators.joins import repeated_join, skew_join
from tallychain.operators.sizing import estimate_partition_count
from tallychain.operators.skew import hot_keys
from tallychain.session import bind_to_session, clone_session
from tallychain.storage.scratch import IterationCheckpoint, materialize

logger = logging.getLogger(__name__)

# Tolerance for floating-point differences caused by summation order.
_TOLERANCE = 1e-12
# Broadcasts are collected on the driver first. One per sweep adds up to many copies of the graph.
_DISABLE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}

Sweep = Callable[[DataFrame, bool], DataFrame]


def louvain_communities(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``community`` id.

    ``edges`` must be materialized and contain each vertex pair once.

    Vertices move to the neighbouring community with the highest modularity gain, then each
    community is contracted into a vertex of a smaller graph. This repeats until modularity stops
    improving. Unlike label propagation, it keeps highly connected exchange addresses from
    collapsing the graph into a single community.
    """
    spark = edges.sparkSession
    graph = index_vertices(
        bind_to_session(edges, clone_session(spark, _DISABLE_BROADCAST_CONF))
    )
    arcs = materialize(
        add_reverse_edges(graph.edges).select("src", "dst", lit(1.0).alias("weight"))
    )
    total_weight = float(max(arcs.count(), 1))
    mappings = []
    while True:
        mapping, gain = _move_vertices(arcs, total_weight)
        mappings.append(mapping)
        logger.info("level %d raised the modularity by %.6f", len(mappings), gain)
        if not gain:
            break
        arcs = materialize(
            relabel_endpoints(arcs, mapping)
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
    assignments = (
        compose_merges(mappings).toDF("id", "community").join(graph.vertices, "id")
    )
    return materialize(assignments.select("vertex", "community"), reader=spark)


def _move_vertices(arcs: DataFrame, total_weight: float) -> tuple[DataFrame, float]:
    """Run the local moving phase for one Louvain level.

    Return each ``vertex`` with its community as ``leader``, and the modularity gain.

    Neighbours that move simultaneously could simply swap communities, so sweeps run in pairs: one
    allows moves to communities with a larger total degree, the other to those with a smaller one.
    Iteration stops when a pair of sweeps no longer improves modularity.
    """
    best_assignments = materialize(
        arcs.groupBy("src").agg(
            F.sum("weight").alias("degree"), col("src").alias("home")
        )
    )
    first_sweep_checkpoint = IterationCheckpoint()
    with _sweep_context(arcs, best_assignments.drop("home"), total_weight) as run_sweep:
        first_sweep_df = first_sweep_checkpoint.save(run_sweep(best_assignments, True))
        initial_score = best_score = _modularity_before_sweep(
            first_sweep_df, total_weight
        )
        # Alternate between two checkpoints so the next attempt does not overwrite the best result.
        for checkpoint in cycle([IterationCheckpoint(), IterationCheckpoint()]):
            assignments = checkpoint.save(
                run_sweep(first_sweep_df, False).select(*best_assignments.columns)
            )
            first_sweep_df = first_sweep_checkpoint.save(run_sweep(assignments, True))
            score = _modularity_before_sweep(first_sweep_df, total_weight)
            if score <= best_score + _TOLERANCE:
                return (
                    best_assignments.select("src", "home").toDF("vertex", "leader"),
                    best_score - initial_score,
                )
            best_assignments, best_score = assignments, score


@contextmanager
def _sweep_context(
    arcs: DataFrame, degrees: DataFrame, total_weight: float
) -> Iterator[Sweep]:
    """Yield a function that runs one sweep, moving vertices towards larger or smaller communities.

    Edges are partitioned by source vertex (``part``) and cached, so a sweep only shuffles the
    neighbours' community assignments to each partition. A hub is too large for one partition, so
    its edges are partitioned by destination and aggregated with a shuffle.
    """
    num_partitions = estimate_partition_count(arcs)
    hubs = hot_keys(arcs, ["src"])
    # Zero-weight self-loops make each vertex's current community a candidate.
    self_loops = degrees.select("src", col("src").alias("dst"), lit(0.0))
    edges = arcs.filter(col("src") != col("dst")).union(self_loops)
    edges = skew_join(edges, degrees, ["src"], sample_from=arcs)
    is_hub_edge = col("_lanes").isNotNull()
    partition_key = col("src")
    if hubs is not None:
        edges = edges.join(broadcast(hubs), "src", "left")
        partition_key = when(is_hub_edge, col("dst")).otherwise(partition_key)
    edges = materialize(
        edges.withColumn(
            "part", pmod(xxhash64(partition_key), num_partitions).cast("int")
        )
    )
    routing_table = materialize(edges.select("dst", "part").distinct())
    cached_edges = (
        edges.repartitionById(num_partitions, "part")
        .sortWithinPartitions("part", "dst")
        .persist()
    )

    def run_sweep(vertices: DataFrame, towards_larger: bool) -> DataFrame:
        volumes = vertices.groupBy("home").agg(F.sum("degree")).toDF("option", "volume")
        assignments = vertices.select("src", "home").toDF("dst", "option")
        messages = routes.join(
            skew_join(assignments, volumes, ["option"])
        ).repartitionById(num_partitions, "part")
        candidates = cached_edges.join(messages, ["part", "dst"])
        groups = [(candidates, ["part", "src"])]
        if hubs is not None:
            groups = [
                (candidates.filter(~is_hub_edge), ["part", "src"]),
                (candidates.filter(is_hub_edge), ["src"]),
            ]
        updates = (
            _assign_best_communities(*group, total_weight, towards_larger)
            for group in groups
        )
        return reduce(DataFrame.union, updates)

    try:
        with repeated_join(routing_table, ["dst"]) as routes:
            yield run_sweep
    finally:
        cached_edges.unpersist()


def _assign_best_communities(
    candidates: DataFrame,
    vertex_keys: list[str],
    total_weight: float,
    towards_larger: bool,
) -> DataFrame:
    """Assign each vertex to its best candidate community if the sweep direction allows the move.

    ``old_pull`` is the vertex's edge weight to its previous community, and ``old_volume`` is that
    community's total degree.
    """
    is_current = col("at_home")
    community = struct("volume", "option")
    volume_without_vertex = col("volume") - when(is_current, col("degree")).otherwise(
        0.0
    )
    gain = col("pull") - col("degree") * volume_without_vertex / total_weight
    best = F.max(struct(gain, is_current, community.alias("community")))["community"]
    current = F.max(when(is_current, community))
    selected = greatest(best, current) if towards_larger else least(best, current)
    return (
        candidates.groupBy(*vertex_keys, "degree", "option", "volume")
        .agg(
            F.sum("weight").alias("pull"),
            F.max(col("src") == col("dst")).alias("at_home"),
        )
        .groupBy(*vertex_keys, "degree")
        .agg(
            selected["option"].alias("home"),
            F.max(when(is_current, col("pull"))).alias("old_pull"),
            current["volume"].alias("old_volume"),
        )
        .drop("part")
    )


def _modularity_before_sweep(sweep_df: DataFrame, total_weight: float) -> float:
    """Compute the modularity before a sweep, excluding the constant contribution of self-loops."""
    internal_weight = F.sum("old_pull")
    expected = F.sum(col("degree") * col("old_volume"))
    return (
        sweep_df.agg(
            internal_weight / total_weight - expected / total_weight**2
        ).first()[0]
        or 0.0
    )
