"""Wash trading detection: circular transfers that inflate the rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallychain.functions.dates import SECONDS_PER_WEEK
from tallychain.graph.numbering import relabel_endpoints
from tallychain.graph.strong import strongly_connected_components
from tallychain.operators.asof import asof_join
from tallychain.operators.joins import skew_join
from tallychain.sources.views import ledger_sort_key
from tallychain.storage.scratch import materialize, materialize_result


def wash_trade_round_trips(
    transfers: DataFrame, max_seconds: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Match each transfer to the first reverse transfer of equal value within ``max_seconds``."""
    keys = ["from_address", "to_address", "value"]
    edges = materialize(transfers.select(*keys, ledger_sort_key().alias("place")))

    def reverse_edges(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("to_address", "from_address", "value", *columns).toDF(
            *keys, *columns
        )

    # Few edges have a matching reverse edge, and only those need sorting for the as-of join.
    reciprocal = materialize(
        skew_join(edges, reverse_edges(edges).distinct(), keys, "left_semi")
    )
    return (
        asof_join(
            reciprocal, reverse_edges(reciprocal, "place"), keys, "place", forward=True
        )
        .select(
            "place.hash",
            *keys,
            col("match.place.hash").alias("return_hash"),
            (col("match.place.block_timestamp") - col("place.block_timestamp")).alias(
                "seconds_between"
            ),
        )
        .filter(col("seconds_between") <= max_seconds)
    )


def wash_trading_rings(transfers: DataFrame) -> DataFrame:
    """Find rings: strongly connected components of transfers with the same value and month.

    Rings can be of any size. ``ring_id`` is the smallest member address, and ``transfer_count`` is
    the number of transfers within the ring.
    """

    def to_vertex(address_col: str) -> Column:
        return struct("month", "value", col(address_col).alias("address"))

    edges = materialize(
        transfers.groupBy("month", "value", "from_address", "to_address")
        .count()
        .select(
            to_vertex("from_address").alias("src"),
            to_vertex("to_address").alias("dst"),
            "count",
        )
    )
    members = materialize_result(
        edges.sparkSession, lambda: strongly_connected_components(edges)
    )
    internal_transfer_counts = (
        relabel_endpoints(edges, members)
        .filter(col("src") == col("dst"))
        .groupBy(col("src").alias("component"))
        .agg(F.sum("count").alias("transfer_count"))
    )
    rings = members.groupBy("component").agg(
        F.min("vertex.address").alias("ring_id"), count("*").alias("ring_size")
    )
    summaries = materialize(rings.join(internal_transfer_counts, "component"))
    return skew_join(members, summaries, ["component"]).select(
        "vertex.*", "ring_id", "ring_size", "transfer_count"
    )
