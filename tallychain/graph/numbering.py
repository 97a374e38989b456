"""Replace long vertex names with 64-bit ids to reduce shuffle size in iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from tallychain.operators.joins import skew_join
from tallychain.operators.sizing import estimate_partition_count
from tallychain.storage.scratch import materialize

_SERIAL_BITS = 56


@dataclass(frozen=True)
class IndexedGraph:
    """Materialized ``vertices`` (``vertex``, ``id``) and the ``edges`` between their ids.

    Ids are ordered by vertex degree, to within a factor of two.
    """

    vertices: DataFrame
    edges: DataFrame


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` flagging the original."""
    forward = struct("src", "dst", lit(True).alias("forward"))
    backward = struct(
        col("dst").alias("src"), col("src").alias("dst"), lit(False).alias("forward")
    )
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *attribute_cols)


def relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using the two-column ``mapping``; drop edges with an unmapped endpoint."""
    relabelled_df = edges
    for endpoint in ("src", "dst"):
        joined_df = skew_join(
            relabelled_df,
            mapping.toDF(endpoint, "_name"),
            [endpoint],
            sample_from=edges,
        )
        relabelled_df = joined_df.withColumn(endpoint, col("_name")).select(
            *edges.columns
        )
    return relabelled_df


def index_vertices(edges: DataFrame, cyclic_only: bool = False) -> IndexedGraph:
    """Build a graph with numeric vertex ids from the materialized ``edges``.

    With ``cyclic_only``, source and sink vertices are dropped along with their edges, since they
    cannot be part of a cycle.
    """
    degrees = (
        add_reverse_edges(edges)
        .groupBy(col("src").alias("vertex"))
        .agg(count("*").alias("degree"), count_if("forward").alias("out_degree"))
    )
    if cyclic_only:
        degrees = degrees.filter(col("out_degree").between(1, col("degree") - 1))
    # Hash partitioning and sorting within partitions keep ids deterministic across task retries.
    sorted_df = degrees.repartition(
        estimate_partition_count(edges), "vertex"
    ).sortWithinPartitions("vertex")
    degree_bucket = shiftleft(floor(log2("degree")), _SERIAL_BITS)
    vertices = materialize(
        sorted_df.select(
            "vertex", (degree_bucket + monotonically_increasing_id()).alias("id")
        )
    )
    return IndexedGraph(vertices, materialize(relabel_endpoints(edges, vertices)))
