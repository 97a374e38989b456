"""Monthly revenue per scam, updated incrementally as payments and scam addresses change.

The pipeline has four tables, each of which tracks its applied batches:

- ``transfers``: the latest record per hash, with the payment it replaced.
- ``receipts``: monthly totals for every address, used to backfill newly listed addresses.
- ``listings``: the latest address list per scam.
- ``report``: scam revenue. Updated last and atomically, so readers only see complete batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, inline, lit, struct, when

from tallychain.functions.amounts import scale_value
from tallychain.functions.text import distinct_non_empty_strings
from tallychain.operators.joins import join_small_lookup
from tallychain.operators.ranking import first_per_key
from tallychain.sources.lines import parse_transactions
from tallychain.sources.views import is_transfer, latest
from tallychain.storage.keyed import KeyedTable
from tallychain.storage.scratch import materialize, scratch_scope
from tallychain.storage.table import Table

_TOTALS_SCHEMA = "month string, payment_count bigint, value decimal(38,0)"
_PAYMENT_TYPE = "struct<address: string, month: string, value: decimal(38,0)>"


class ScamRevenueTables:
    """Scam revenue tables in ``folder``. Batches may arrive in any order and are applied once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.transfers = KeyedTable(
            spark,
            f"{folder}/transfers",
            ["hash"],
            latest,
            "hash string, loaded_at timestamp_ntz, line_id bigint, "
            f"pays {_PAYMENT_TYPE}, replaces {_PAYMENT_TYPE}, batch string",
        )
        self.receipts = KeyedTable(
            spark,
            f"{folder}/receipts",
            ["address"],
            lambda df: _aggregate_monthly_totals(df, "address"),
            f"address string, {_TOTALS_SCHEMA}",
        )
        self.listings = Table(
            spark,
            f"{folder}/listings",
            schema="scam_id string, fetched_at timestamp_ntz, fetch_id bigint, "
            "addresses array<string>",
        )
        self.report = Table(
            spark, f"{folder}/report", schema=f"scam_id string, {_TOTALS_SCHEMA}"
        )

    def read(self) -> DataFrame:
        """Return monthly transfer totals per scam, based on its currently listed addresses."""
        scaled_value = scale_value("value").alias("value_scaled")
        return self.report.read().select(
            "scam_id", "month", "payment_count", scaled_value
        )

    def add_transactions(self, lines: DataFrame, batch_id: str) -> None:
        """Apply a batch of transaction lines. A correction replaces its hash's previous payment."""
        batch_key = f"transactions/{batch_id}"
        with scratch_scope(self.spark):
            self._update_receipts()
            if batch_key not in self.transfers.applied_batches():
                self.transfers.append(self._newer_versions(lines, batch_key), batch_key)
            self._publish(batch_key)

    def add_fetches(self, fetches: DataFrame, batch_id: str) -> None:
        """Apply a batch of scam tracker records.

        An empty address list clears the scam's addresses; a null list is ignored.
        """
        batch_key = f"fetches/{batch_id}"
        existing = self.listings.read()
        incoming = fetches.select(*existing.columns).dropna(
            subset=["scam_id", "addresses"]
        )
        latest_first = [desc("fetched_at"), desc("fetch_id")]
        latest_listings = first_per_key(
            existing.union(incoming), ["scam_id"], latest_first
        )
        with scratch_scope(self.spark):
            self.listings.replace(latest_listings, batch_key)
            self._publish(batch_key)

    def _newer_versions(self, lines: DataFrame, batch_key: str) -> DataFrame:
        payment = struct(col("to_address").alias("address"), "month", "value")
        incoming = latest(parse_transactions(lines)).select(
            "hash", "loaded_at", "line_id", when(is_transfer(), payment).alias("pays")
        )
        version = struct("loaded_at", "line_id")
        existing = self.transfers.read().select(
            "hash", version.alias("stored"), col("pays").alias("replaces")
        )
        return materialize(
            incoming.join(existing, "hash", "left")
            .filter(col("stored").isNull() | (version > col("stored")))
            .select(*incoming.columns, "replaces", lit(batch_key).alias("batch"))
        )

    def _changes(self, batch_key: str) -> DataFrame:
        """Return the signed deltas that a batch of transfers applies to the receipts."""

        def build_delta(name: str, sign: int) -> Column:
            return struct(col(name).alias("payment"), lit(sign).alias("payment_count"))

        signed_value = (col("payment.value") * col("payment_count")).alias("value")
        deltas = (
            self.transfers.versions()
            .filter(col("batch") == batch_key)
            .select(inline(array(build_delta("pays", 1), build_delta("replaces", -1))))
            .filter(col("payment").isNotNull())
            .select("payment.address", "payment.month", "payment_count", signed_value)
        )
        return _aggregate_monthly_totals(deltas, "address")

    def _update_receipts(self) -> None:
        """Sync receipts with transfers, which may be one batch ahead after an interruption."""
        for batch_key in self.transfers.applied_batches()[
            len(self.receipts.applied_batches()) :
        ]:
            self.receipts.append(self._changes(batch_key), batch_key)

    def _publish(self, batch_key: str) -> None:
        """Update the report incrementally for a transfer batch; rebuild it for any other change."""
        self._update_receipts()
        receipt_batches = self.receipts.applied_batches()
        listing_batches = self.listings.applied_batches()
        scam_addresses = self.listings.read().select(
            "scam_id", explode(distinct_non_empty_strings("addresses")).alias("address")
        )
        # A report version is identified by its receipt and listing batch counts.
        version = f"{len(receipt_batches)}-{len(listing_batches)}"
        published_versions = self.report.applied_batches()
        if version in published_versions:
            return
        if receipt_batches[-1:] == [batch_key] and published_versions[-1:] == [
            f"{len(receipt_batches) - 1}-{len(listing_batches)}"
        ]:
            deltas = join_small_lookup(
                self._changes(batch_key), scam_addresses, ["address"]
            ).drop("address")
            revenue = self.report.read().unionByName(deltas)
        else:
            revenue = join_small_lookup(
                self.receipts.versions(), scam_addresses, ["address"]
            )
        self.report.replace(_aggregate_monthly_totals(revenue, "scam_id"), version)


def refresh_scam_takings(
    spark: SparkSession,
    transactions: Mapping[str, DataFrame],
    fetches: Mapping[str, DataFrame],
    output: str,
) -> DataFrame:
    """Apply transaction and fetch batches alternately and return the stored report."""
    tables = ScamRevenueTables(spark, output)
    for tx_batch_id, fetch_batch_id in zip_longest(transactions, fetches):
        if tx_batch_id is not None:
            tables.add_transactions(transactions[tx_batch_id], tx_batch_id)
        if fetch_batch_id is not None:
            tables.add_fetches(fetches[fetch_batch_id], fetch_batch_id)
    return tables.read()


def _aggregate_monthly_totals(df: DataFrame, key: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("payment_count", "value"))
    return (
        df.groupBy(key, "month").agg(*sums).filter("payment_count != 0 OR value != 0")
    )
