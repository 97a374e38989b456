"""Incremental batch merges into stored tables.

The result of each merge is independent of how the batches are split or ordered. A batch's data and
id are committed atomically, so all batches can be safely replayed after an interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode_outer,
    sort_array,
    struct,
    when,
)

from tallychain.functions.text import distinct_non_empty_strings
from tallychain.sources.lines import parse_transactions
from tallychain.storage.keyed import KeyedTable
from tallychain.storage.scratch import scratch_scope
from tallychain.storage.table import Table

Batches = Mapping[str, DataFrame]

_TOTAL_FIELDS = (
    "tx_count",
    "total_value",
    "value_count",
    "total_gas_price",
    "price_count",
)
_REGISTRY_FIELDS = ("url", "category", "status")


def upsert_transactions(
    spark: SparkSession, batches: Batches, output: str
) -> DataFrame:
    """Upsert batches of transaction lines by hash and return the table.

    The latest record for a hash replaces the whole row, while ``first_loaded_at`` keeps the
    earliest load time. Each batch is appended without reading existing rows.
    """
    table = transaction_table(spark, output)
    _apply_new_batches(batches, table, _upsert_batch)
    return table.read()


def transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`upsert_transactions`, deduplicated by hash on read.

    It contains every field except the call data, so transfer analyses can read it to avoid both
    parsing and the shuffle by hash.
    """
    return KeyedTable(spark, path, ["hash"], _get_latest_records)


def refresh_monthly_totals(
    spark: SparkSession, batches: Batches, output: str
) -> DataFrame:
    """Add batches of transaction lines to the exact monthly totals and return the totals.

    Late-arriving records count towards their transaction month. Earlier batches are not reread.
    """
    table = Table(spark, output)
    _apply_new_batches(batches, table, _add_to_totals)
    return table.read()


def merge_scam_registry(
    spark: SparkSession, batches: Batches, output: str
) -> DataFrame:
    """Merge batches of scam tracker records and return the current row for each scam.

    Each field holds the latest non-null value in fetch order. Its fetch time and id are stored with
    it, so a late-arriving record never overwrites a newer value. Addresses accumulate.
    """
    table = Table(spark, output)
    _apply_new_batches(batches, table, _merge_fetches)
    return table.read().withColumns(
        {name: col(name)["value"] for name in _REGISTRY_FIELDS}
    )


def _apply_new_batches(
    batches: Batches, table: Table, merge_batch: Callable[[Table, DataFrame, str], None]
) -> None:
    applied_ids = set(table.applied_batches())
    for batch_id, batch_df in batches.items():
        if batch_id not in applied_ids:
            with scratch_scope(table.spark):
                merge_batch(table, batch_df, batch_id)


def _upsert_batch(table: Table, lines: DataFrame, batch_id: str) -> None:
    transactions = parse_transactions(lines).filter(col("hash") != "").drop("input")
    table.append(
        _get_latest_records(
            transactions.withColumn("first_loaded_at", col("loaded_at"))
        ),
        batch_id,
    )


def _get_latest_records(versions: DataFrame) -> DataFrame:
    metadata_columns = ("hash", "line_id", "loaded_at", "first_loaded_at")
    data_columns = [name for name in versions.columns if name not in metadata_columns]
    latest_record = F.max(struct("loaded_at", "line_id", *data_columns))
    return versions.groupBy("hash").agg(
        latest_record["line_id"].alias("line_id"),
        latest_record["loaded_at"].alias("loaded_at"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        *(latest_record[name].alias(name) for name in data_columns),
    )


def _add_to_totals(table: Table, lines: DataFrame, batch_id: str) -> None:
    batch_totals = (
        parse_transactions(lines)
        .groupBy("month")
        .agg(
            count("*").alias("tx_count"),
            F.sum("value").alias("total_value"),
            count("value").alias("value_count"),
            F.sum("gas_price").alias("total_gas_price"),
            count("gas_price").alias("price_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    totals = (
        batch_totals.unionByName(table.read_like(batch_totals))
        .groupBy("month")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_FIELDS),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    table.replace(totals, batch_id)


def _merge_fetches(table: Table, fetches: DataFrame, batch_id: str) -> None:
    def to_versioned_value(name: str) -> Column:
        value = col(name)
        return when(
            value.isNotNull(), struct("fetched_at", "fetch_id", value.alias("value"))
        )

    records = fetches.filter(col("scam_id").isNotNull()).select(
        "scam_id",
        *(to_versioned_value(name).alias(name) for name in _REGISTRY_FIELDS),
        distinct_non_empty_strings("addresses").alias("addresses"),
        col("fetched_at").alias("first_fetched_at"),
        col("fetched_at").alias("last_fetched_at"),
    )
    # collect_set grows with a scam's distinct addresses rather than its fetch count, and is
    # partially aggregated before the shuffle.
    registry = (
        records.unionByName(table.read_like(records))
        .withColumn("address", explode_outer("addresses"))
        .groupBy("scam_id")
        .agg(
            *(F.max(name).alias(name) for name in _REGISTRY_FIELDS),
            sort_array(collect_set("address")).alias("addresses"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )
    table.replace(registry, batch_id)
