"""Common views over parsed records, used as input by most analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from tallychain.operators.joins import join_small_lookup
from tallychain.operators.ranking import first_per_key
from tallychain.storage.scratch import materialize

LEDGER_ORDER = ("block_timestamp", "block_number", "transaction_index", "hash")


def latest_first_order() -> list[Column]:
    """Return sort expressions for descending load time, with ties broken by descending line ID."""
    return [desc("loaded_at"), desc("line_id")]


def latest(rows: DataFrame, key: str = "hash") -> DataFrame:
    """Return the latest loaded record per non-empty key, resolving duplicates and corrections."""
    return first_per_key(rows.filter(col(key) != ""), [key], latest_first_order())


def transfers(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate transactions and keep those that move value between two different addresses."""
    return filter_transfers(latest(transactions_df))


def filter_transfers(transactions_df: DataFrame) -> DataFrame:
    """Apply the :func:`transfers` filter without its shuffle, for data already unique by hash."""
    return transactions_df.filter(is_transfer())


def is_transfer() -> Column:
    """Check whether a transaction moves value between two different addresses."""
    sender = col("from_address")
    recipient = col("to_address")
    return (
        (col("value") > 0) & (sender != "") & (recipient != "") & (sender != recipient)
    )


def get_transfers_for_addresses(
    transactions_df: DataFrame, addresses_df: DataFrame, address_column: str
) -> DataFrame:
    """Return :func:`transfers` whose ``address_column`` matches a small lookup table's ``address``.

    Filtering before deduplication would be incorrect, since a correction may change the address.
    Instead, matching rows are materialized and a second pass finds the latest version of each hash.
    This scans the export twice, but avoids shuffling unmatched rows if the matched hashes can be
    broadcast, and otherwise shuffles only their keys.
    """
    lookup_df = (
        addresses_df.select(col("address").alias(address_column))
        .filter(col(address_column) != "")
        .distinct()
    )
    transfers_df = filter_transfers(transactions_df).drop("input")
    matched_df = materialize(
        join_small_lookup(transfers_df, lookup_df, [address_column], "left_semi")
    )
    versions_df = transactions_df.select("hash", "loaded_at", "line_id")
    hashes_df = matched_df.select("hash").distinct()
    latest_df = latest(join_small_lookup(versions_df, hashes_df, ["hash"], "left_semi"))
    return matched_df.join(latest_df, ["hash", "loaded_at", "line_id"], "left_semi")


def explode_transfer_legs(transfers_df: DataFrame) -> DataFrame:
    """Explode each transfer into two legs with ``address``, ``counterparty`` and ``incoming``."""

    def build_leg(
        address_column: str, counterparty_column: str, incoming: bool
    ) -> Column:
        return struct(
            col(address_column).alias("address"),
            col(counterparty_column).alias("counterparty"),
            lit(incoming).alias("incoming"),
        )

    legs = array(
        build_leg("to_address", "from_address", incoming=True),
        build_leg("from_address", "to_address", incoming=False),
    )
    return transfers_df.select(inline(legs), "*").drop("from_address", "to_address")


def ledger_sort_key() -> Column:
    """Build a struct that sorts transactions by time, block number, index and hash, nulls last."""
    timestamp, block_number, tx_index, tx_hash = map(col, LEDGER_ORDER)
    return struct(
        timestamp,
        block_number.isNull().alias("no_block_number"),
        block_number,
        tx_index.isNull().alias("no_index"),
        tx_index,
        tx_hash,
    )


def get_scam_address_pairs(scams_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``scam_id`` and non-empty ``address``."""
    return scams_df.filter(col("address") != "").select("scam_id", "address").distinct()


def get_scam_addresses(scams_df: DataFrame, alias: str = "address") -> DataFrame:
    """Return the distinct non-empty reported addresses in a column named by ``alias``."""
    return (
        scams_df.filter(col("address") != "")
        .select(col("address").alias(alias))
        .distinct()
    )
