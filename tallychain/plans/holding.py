"""Holding times: how long an address holds funds before spending them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from tallychain.functions.amounts import (
    AMOUNT_TYPE,
    as_double,
    coalesce_zero,
    safe_divide,
)
from tallychain.operators.balances import with_balances
from tallychain.operators.scans import running, add_running_aggregates_by_group_size
from tallychain.sources.views import ledger_sort_key, explode_transfer_legs
from tallychain.storage.scratch import materialize


def value_holding_times(transfers: DataFrame) -> DataFrame:
    """Return each transfer's amount funded by earlier receipts, and its mean holding time.

    Each incoming transfer is a lot. Lots are consumed FIFO in ledger order and split as needed.
    Any amount they cannot cover is unfunded and is never matched to later lots. Holding times are
    weighted by the matched amounts.

    An address's lots and the funded parts of its payments form two sequences of intervals over
    cumulative value. A payment consumes a lot where their intervals overlap, so merging the
    sequences avoids a FIFO queue that a single task would have to process sequentially.
    """
    sort_key = ledger_sort_key().alias("place")
    keyed_transfers = materialize(
        transfers.select("from_address", "to_address", "value", sort_key)
    )
    legs = with_balances(
        explode_transfer_legs(keyed_transfers).drop("counterparty"),
        "address",
        ["place"],
    )

    is_incoming = col("incoming")
    cumulative_received = col("received")
    start = cumulative_received - when(is_incoming, col("value")).otherwise(
        col("before")
    )
    end = cumulative_received - when(is_incoming, 0).otherwise(col("after"))
    tx_hash = when(~is_incoming, col("place.hash")).alias("hash")
    interval = struct(
        end.alias("end"), col("place.block_timestamp").alias("time"), tx_hash
    )
    intervals = legs.filter(start < end).select(
        "address", start.alias("start"), "incoming", interval.alias("stretch")
    )
    merged_intervals = add_running_aggregates_by_group_size(
        intervals,
        ["address"],
        ["start", "incoming"],
        lot=running(F.max, when(is_incoming, col("stretch"))),
        payment=running(F.max, when(~is_incoming, col("stretch"))),
    )
    matched_value = least(coalesce_zero("lot.end"), coalesce_zero("payment.end")) - col(
        "start"
    )
    held_seconds = col("payment.time") - col("lot.time")
    matched_lots = (
        merged_intervals.filter(matched_value > 0)
        .groupBy("payment.hash")
        .agg(
            count("*").alias("lots"),
            F.sum(as_double(matched_value) * held_seconds).alias("value_seconds"),
        )
    )

    funded_value = col("before") - col("after")
    return (
        legs.filter(~is_incoming)
        .withColumn("hash", col("place.hash"))
        .join(matched_lots, "hash", "left")
        .select(
            "hash",
            col("address").alias("from_address"),
            funded_value.cast(AMOUNT_TYPE).alias("funded_value"),
            (col("value") - funded_value).cast(AMOUNT_TYPE).alias("unfunded_value"),
            coalesce_zero("lots").alias("lot_count"),
            safe_divide("value_seconds", funded_value).alias("avg_held_seconds"),
        )
    )
