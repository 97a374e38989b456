"""Directed triangle counting without enumerating the neighbour pairs of high-degree vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
)

from tallychain.graph.numbering import index_vertices
from tallychain.operators.joins import skew_join


def count_directed_triangles(edges: DataFrame) -> DataFrame:
    """Count the ``cycles`` a → b → c → a for each ``vertex`` that is on at least one.

    ``edges`` must be materialized and deduplicated. Adjacency lists contain only higher-degree
    neighbours (Schank and Wagner 2005), so with m edges no list exceeds 2 * sqrt(m) and a hub's is
    nearly empty. Each triangle is found exactly once, by intersecting two lists at the edge
    opposite its highest-degree vertex.
    """
    graph = index_vertices(edges, cyclic_only=True)

    def collect_higher_neighbours(vertex_col: str, neighbour_col: str) -> DataFrame:
        oriented_edges = graph.edges.filter(col(neighbour_col) > col(vertex_col))
        return oriented_edges.groupBy(vertex_col).agg(collect_list(neighbour_col))

    dst_successors = collect_higher_neighbours("src", "dst").toDF("dst", "paid_by_dst")
    src_predecessors = collect_higher_neighbours("dst", "src").toDF("src", "paying_src")
    with_successors = skew_join(graph.edges, dst_successors, ["dst"])
    with_neighbours = skew_join(
        with_successors, src_predecessors, ["src"], sample_from=graph.edges
    )
    return (
        with_neighbours.withColumn(
            "top", explode(array_intersect("paid_by_dst", "paying_src"))
        )
        .select(explode(array("src", "dst", "top")).alias("id"))
        .groupBy("id")
        .agg(count("*").alias("cycles"))
        .join(graph.vertices, "id")
        .select("vertex", "cycles")
    )
