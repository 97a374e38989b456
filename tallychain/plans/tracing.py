"""Forward tracing and taint analysis of funds from reported scams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from tallychain.functions.amounts import coalesce_zero, safe_divide
from tallychain.graph.taint import propagate_taint
from tallychain.graph.trails import earliest_arrivals
from tallychain.operators.sizing import is_small_lookup
from tallychain.plans.network import as_edges
from tallychain.sources.views import ledger_sort_key, get_scam_addresses
from tallychain.storage.scratch import materialize, materialize_result


def scam_fund_tracing(
    transfers: DataFrame, scams: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Return addresses reachable from a scam, with minimum hop count and earliest arrival time.

    Paths are time-respecting: each transfer is sent by the recipient of the previous transfer, at
    the same time or later.
    """
    edges = materialize(
        as_edges(transfers, "block_timestamp").toDF("src", "dst", "time")
    )
    arrivals = earliest_arrivals(edges, get_scam_addresses(scams, "vertex"), max_hops)
    return arrivals.toDF("address", "hops", "earliest_time")


def scam_taint_shares(transfers: DataFrame, scams: DataFrame) -> DataFrame:
    """Compute how much of each address's received value and balance originates from scams.

    Most of the ledger is quickly reachable through exchanges, so paths are weighted: tainted and
    clean funds mix proportionally on each transfer, in ledger order and with no hop limit
    (see :mod:`tallychain.graph.taint`). ``taint_share`` is the tainted fraction of the total value
    an address received, or 1 for a scam address.
    """

    def compute_taint() -> DataFrame:
        edges = as_edges(
            transfers.withColumn("step", ledger_sort_key()), "value", "step"
        )
        payments = materialize(
            edges.withColumn("payment", monotonically_increasing_id())
        )
        return propagate_taint(
            _with_compact_sort_keys(payments), get_scam_addresses(scams, "vertex")
        )

    share = least(coalesce_zero(safe_divide("tainted_received", "received")), lit(1.0))
    return materialize_result(transfers.sparkSession, compute_taint).select(
        col("vertex").alias("address"),
        col("is_source").alias("is_scam"),
        col("received").alias("received_value"),
        col("tainted_received").alias("tainted_value"),
        when(col("is_source"), 1.0).otherwise(share).alias("taint_share"),
        "balance",
        "tainted_balance",
    )


def _with_compact_sort_keys(payments: DataFrame) -> DataFrame:
    """Shrink the sort keys of materialized payments, keeping the hash only where it breaks a tie.

    Sort order is preserved. If there are too many ties to broadcast, all hashes are kept.
    """
    keyed = payments.withColumn("slot", xxhash64(col("step").dropFields("hash")))
    ties = materialize(keyed.groupBy("slot").count().filter(col("count") > 1))
    if not is_small_lookup(ties):
        return payments
    tie_breaker = when(col("count").isNotNull(), col("step.hash"))
    return (
        keyed.join(broadcast(ties), "slot", "left")
        .withColumn("step", col("step").withField("hash", tie_breaker))
        .select(*payments.columns)
    )
