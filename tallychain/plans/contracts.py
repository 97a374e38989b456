"""Contract analyses: method usage, token transfers, lifecycle, clones and similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    struct,
    try_sum,
    when,
)

from tallychain.functions import calldata
from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide
from tallychain.functions.dates import utc_day
from tallychain.operators.joins import skew_join
from tallychain.operators.overlap import find_overlapping_sets, find_similar_sets
from tallychain.operators.ranking import first_per_key
from tallychain.plans.totals import aggregate_totals
from tallychain.sources.views import latest, explode_transfer_legs
from tallychain.storage.scratch import materialize


def contract_method_usage(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute call count, distinct senders and average gas per contract and function selector.

    ``declared`` indicates whether the contract declares the function. The selector ``''`` covers
    plain payments and calldata too short to contain a selector.
    """
    # Extract the selector first to avoid shuffling long calldata.
    transactions_with_selector = transactions.withColumn(
        "selector", calldata.selector("input")
    )
    calls = _get_contract_calls(transactions_with_selector, catalog, "selector", "gas")
    usage = materialize(
        calls.groupBy("address", "selector").agg(
            count("*").alias("call_count"),
            _count_distinct_senders().alias("sender_count"),
            avg("gas").alias("avg_gas"),
        )
    )
    return skew_join(
        usage, catalog.select("address", "signatures"), ["address"]
    ).select(
        *usage.columns, array_contains("signatures", col("selector")).alias("declared")
    )


def token_transfers(transactions: DataFrame) -> DataFrame:
    """Decode token transfers from calldata; they do not appear in the ``value`` column.

    ``token`` is the called contract. ``amount`` is exact, or null if it has more than 38 digits.
    """
    # Null out non-transfer calldata but keep the rows until after deduplication, because they may
    # be corrections of a transfer.
    transfer_calldata = when(calldata.is_token_transfer("input"), col("input"))
    return (
        latest(transactions.withColumn("call", transfer_calldata))
        .filter(col("call").isNotNull() & (col("to_address") != ""))
        .select(
            "hash",
            col("to_address").alias("token"),
            col("from_address").alias("sender"),
            calldata.word_to_address(calldata.extract_argument("call", 0)).alias(
                "receiver"
            ),
            calldata.word_to_amount(calldata.extract_argument("call", 1)).alias(
                "amount"
            ),
            "month",
        )
    )


def token_holder_flows(transactions: DataFrame) -> DataFrame:
    """Sum the exact amounts received and sent per token and holder, in the token's own units.

    Callers can request any amount, so a total that overflows 38 digits is null instead of an error.
    """
    transfers = token_transfers(transactions).withColumnsRenamed(
        {"sender": "from_address", "receiver": "to_address"}
    )
    is_incoming = col("incoming")
    amount = col("amount")
    received, sent = (
        try_sum(when(condition, amount).otherwise(0))
        for condition in (is_incoming, ~is_incoming)
    )
    return (
        explode_transfer_legs(transfers.filter(amount.isNotNull()))
        .groupBy("token", col("address").alias("holder"))
        .agg(
            count("*").alias("transfer_count"),
            received.alias("received"),
            sent.alias("sent"),
            (received - sent).alias("net"),
        )
    )


def contract_clone_groups(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group contracts with identical code and total their transaction counts and value.

    Each group is identified by the address of its oldest contract.
    """
    recipient_totals = aggregate_totals(latest(transactions), "to_address")
    return (
        catalog.filter(col("code_hash").isNotNull())
        .join(
            recipient_totals.withColumnRenamed("to_address", "address"),
            "address",
            "left",
        )
        .groupBy("code_hash")
        .agg(
            F.min(struct("block_number", "address"))["address"].alias(
                "original_address"
            ),
            count("*").alias("contract_count"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            coalesce_zero(F.sum("tx_count")).alias("tx_count"),
            as_double(coalesce_zero(F.sum("total_value"))).alias("total_value"),
        )
        .filter(col("contract_count") > 1)
        .drop("code_hash")
    )


def contract_lifecycle(
    transactions: DataFrame, catalog: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return creation, first call and last call times per contract, including unused contracts."""
    call_stats = (
        _get_contract_calls(transactions, catalog, "block_timestamp")
        .groupBy("address")
        .agg(
            count("*").alias("call_count"),
            count_distinct(utc_day("block_timestamp")).alias("active_days"),
            _count_distinct_senders().alias("sender_count"),
            F.min("block_timestamp").alias("first_call_time"),
            F.max("block_timestamp").alias("last_call_time"),
        )
    )
    contracts = materialize(
        catalog.select("address", "block_number").join(call_stats, "address", "left")
    )
    block_times = (
        latest(blocks)
        .groupBy(col("number").alias("block_number"))
        .agg(F.min("block_time").alias("created_time"))
    )
    return skew_join(contracts, block_times, ["block_number"], "left").select(
        "address",
        "created_time",
        *(
            coalesce_zero(name).alias(name)
            for name in ("call_count", "active_days", "sender_count")
        ),
        "first_call_time",
        "last_call_time",
        (col("first_call_time") - col("created_time")).alias("seconds_to_first_call"),
    )


def contract_co_usage(
    transactions: DataFrame, catalog: DataFrame, min_shared_senders: int = 5
) -> DataFrame:
    """Find pairs of contracts with shared senders. A ``lift`` of 1 indicates independent usage."""
    recipient_senders = materialize(
        transactions.filter(col("from_address") != "")
        .select(col("to_address").alias("address"), "from_address")
        .distinct()
    )
    contract_senders = materialize(
        skew_join(
            recipient_senders, catalog.select("address"), ["address"], "left_semi"
        ).select(col("address").alias("owner"), col("from_address").alias("item"))
    )
    total_senders = contract_senders.select(count_distinct("item")).scalar()
    size_product = as_double("size_a") * col("size_b")
    return find_overlapping_sets(contract_senders, min_shared_senders).select(
        col("owner_a").alias("address_a"),
        col("owner_b").alias("address_b"),
        col("shared").alias("shared_senders"),
        col("size_a").alias("senders_a"),
        col("size_b").alias("senders_b"),
        safe_divide(as_double("shared") * total_senders, size_product).alias("lift"),
    )


def similar_contract_interfaces(
    catalog: DataFrame,
    min_similarity: Fraction = Fraction(4, 5),
    min_signatures: int = 5,
) -> DataFrame:
    """Find all pairs of distinct signature sets with at least the given Jaccard similarity.

    Contracts with the same set are deduplicated to one interface, identified by the lowest address.
    """
    signature_sets = catalog.filter(array_size("signatures") >= min_signatures).select(
        col("address").alias("owner"), col("signatures").alias("items")
    )
    interfaces = materialize(first_per_key(signature_sets, ["items"], ["owner"]))
    return find_similar_sets(interfaces, min_similarity).select(
        col("owner_a").alias("address_a"),
        col("owner_b").alias("address_b"),
        "similarity",
    )


def _get_contract_calls(
    transactions: DataFrame, catalog: DataFrame, *columns: str
) -> DataFrame:
    """Return deduplicated transactions to a catalog ``address``, with sender and ``columns``."""
    address = col("to_address").alias("address")
    calls = latest(transactions).select(address, "from_address", *columns)
    contracts = materialize(catalog.select("address"))
    return skew_join(
        calls, contracts, ["address"], "left_semi", transactions.select(address)
    )


def _count_distinct_senders() -> Column:
    return count_distinct(nullif("from_address", lit("")))
