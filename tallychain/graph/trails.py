"""Temporal reachability over paths whose edges are traversed in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallychain.operators.joins import repeated_join
from tallychain.storage.scratch import IterationCheckpoint

_MIN_TIMESTAMP = -(2**63)


def earliest_arrivals(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Return each non-source ``vertex`` reachable from a source within ``max_hops`` edges.

    ``edges`` must be materialized, and ``time`` must be non-decreasing along a path. In the result,
    ``hops`` is the shortest path length and ``time`` the earliest arrival over all paths. Paths are
    never enumerated: the earliest arrival dominates later ones, so only it is expanded.
    """
    checkpoint = IterationCheckpoint()
    visited = sources.select(
        "vertex", lit(0).alias("hops"), lit(_MIN_TIMESTAMP).alias("time")
    )
    frontier = visited
    with repeated_join(edges, ["src"]) as outgoing_edges:
        for hop in range(1, max_hops + 1):
            arrivals = (
                outgoing_edges.join(
                    frontier.select("vertex", "time").toDF("src", "ready")
                )
                .filter(col("time") >= col("ready"))
                .select("dst", lit(hop), "time")
            )
            previous_time = F.min(when(col("hops") < hop, col("time")))
            updated = checkpoint.save(
                visited.union(arrivals)
                .groupBy("vertex")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("time").alias("time"),
                    F.min("time").eqNullSafe(previous_time).alias("unchanged"),
                )
            )
            visited, frontier = updated.drop("unchanged"), updated.filter(
                ~col("unchanged")
            )
    return visited.filter(col("hops") > 0)
