"""Weighted PageRank (Page, Brin, Motwani and Winograd 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallychain.functions.amounts import coalesce_zero, safe_divide
from tallychain.graph.numbering import index_vertices
from tallychain.operators.joins import repeated_join, skew_join
from tallychain.storage.scratch import IterationCheckpoint, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``vertex`` with its PageRank ``score``.

    ``edges`` must be materialized and distinct, each with a positive ``weight``.

    A vertex distributes its score across its outgoing edges by weight; dangling vertices distribute
    theirs uniformly across all vertices. The uniform term is tracked as a scalar, so each iteration
    needs one join and one aggregation and checkpoints only the contributions received along edges.
    """
    graph = index_vertices(edges)
    vertex_count = max(graph.vertices.count(), 1)
    out_weights = graph.edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    transition_probs = materialize(
        skew_join(graph.edges, out_weights, ["src"]).select(
            col("src").alias("id"), "dst", safe_divide("weight", "sent").alias("share")
        )
    )

    checkpoint = IterationCheckpoint()
    contributions = graph.vertices.select("id", lit(0.0).alias("received")).limit(0)
    score = lit(1 / vertex_count)
    with repeated_join(transition_probs, ["id"]) as links:
        for _ in range(iterations):
            contributions = checkpoint.save(
                links.join(contributions, "left")
                .groupBy(col("dst").alias("id"))
                .agg(F.sum(score * col("share")).alias("received"))
            )
            total_contribution = contributions.select(
                coalesce_zero(F.sum("received"))
            ).first()[0]
            uniform_score = (1 - damping * total_contribution) / vertex_count
            score = uniform_score + damping * coalesce_zero("received")
    return graph.vertices.join(contributions, "id", "left").select(
        "vertex", score.alias("score")
    )
