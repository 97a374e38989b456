"""Connected components for mostly star-shaped graphs, such as those linking duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallychain.graph.components import connected_components
from tallychain.operators.joins import skew_join
from tallychain.storage.scratch import materialize


def link_components(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Label each ``doc_id`` in materialized ``(src, dst)`` links with its component's minimum id.

    Links are hash-partitioned by ``dst``, the low-degree endpoint, and each partition is contracted
    to stars. The iterative Spark algorithm then only has to merge centres where partitions assign
    different ones to the same document.
    """
    num_partitions = links.count() // links_per_task + 1
    centres = materialize(
        links.select(
            "src", "dst", pmod(xxhash64("dst"), lit(num_partitions)).alias("part")
        )
        .groupBy("part")
        .applyInArrow(_contract_partition, "doc_id long, centre long")
        .groupBy("doc_id")
        .agg(F.min("centre").alias("vertex"), collect_set("centre").alias("centres"))
    )
    conflicts = centres.filter(size("centres") > 1)
    if conflicts.isEmpty():
        return centres.select("doc_id", col("vertex").alias("component_id"))
    edges = conflicts.select(
        col("vertex").alias("src"), explode("centres").alias("dst")
    )
    joined_df = skew_join(
        centres.drop("centres"), connected_components(edges), ["vertex"], "left"
    )
    component_id = coalesce("component", "vertex").alias("component_id")
    return materialize(joined_df.select("doc_id", component_id))


def _contract_partition(part: pa.Table) -> pa.Table:
    ids, edges = np.unique(
        [part["src"].to_numpy(), part["dst"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.table({"doc_id": ids, "centre": ids[parent]})
