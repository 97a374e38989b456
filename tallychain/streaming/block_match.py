"""Incremental join of the transaction stream to the block stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, explode
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_WEEK,
    epoch_micros,
    month_of,
)
from tallychain.operators.joins import skew_join
from tallychain.sources.lines import parse_blocks, parse_transactions
from tallychain.storage.keyed import KeyedTable
from tallychain.storage.scratch import materialize
from tallychain.storage.table import collect_distinct_months
from tallychain.streaming.job import StreamJob

MATCH_SCHEMA = (
    "line_id bigint, block_line_id bigint, hash string, block_hash string, miner string"
)
_LINE_SCHEMA = (
    "line_id bigint, loaded_at timestamp_ntz, hash string, block_hash string, miner string, "
    "is_block boolean, month string"
)


class BlockTransactionMatch(StreamJob):
    """Left join each transaction to every record of its block ingested within seven days of it.

    Transactions are emitted immediately, with null block columns until a match arrives. Deliveries
    may be out of order. A watermarked join would drop late ones, so earlier records are buffered in
    a table instead. It is partitioned by ingestion month, and each micro-batch reads only the
    partitions that overlap its join window.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = self._table("lines", _LINE_SCHEMA, "month")
        self.matches = KeyedTable(
            spark, f"{folder}/matches", ["line_id"], _drop_superseded_rows, MATCH_SCHEMA
        )

    def writers(
        self, transaction_lines: DataFrame, block_lines: DataFrame
    ) -> dict[str, DataStreamWriter]:
        transactions = parse_transactions(transaction_lines).select(
            "line_id", "loaded_at", "hash", "block_hash"
        )
        blocks = parse_blocks(block_lines).select(
            "line_id", "loaded_at", col("hash").alias("block_hash"), "miner"
        )
        combined_df = transactions.unionByName(
            blocks, allowMissingColumns=True
        ).withColumns(
            {"is_block": col("miner").isNotNull(), "month": _delivery_month()}
        )
        return {"lines": self._each_batch(combined_df, self._match)}

    def _match(self, batch_df: DataFrame, batch_id: str) -> None:
        new_df = batch_df.filter(col("block_hash") != "")
        candidate_month = explode(array(_delivery_month(-7), _delivery_month(7))).alias(
            "month"
        )
        buffered_df = self.lines.read(
            month=collect_distinct_months(new_df.select(candidate_month))
        )
        matched_df = materialize(
            _join_transactions_to_blocks(new_df, new_df.union(buffered_df)).union(
                _join_transactions_to_blocks(buffered_df, new_df)
            )
        )
        transactions = batch_df.filter(~col("is_block")).select(
            "line_id", "hash", "block_hash"
        )
        output_df = matched_df.unionByName(
            transactions.join(matched_df, "line_id", "left_anti"),
            allowMissingColumns=True,
        )
        # Write matches first: if the job stops between writes, the retry sees the same buffer.
        self.matches.append(output_df, batch_id)
        self.lines.append(new_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def _delivery_month(offset_days: int = 0) -> Column:
    return month_of(date_add(col("loaded_at").cast("date"), offset_days))


def _join_transactions_to_blocks(
    transaction_side: DataFrame, block_side: DataFrame
) -> DataFrame:
    transactions = transaction_side.filter(~col("is_block")).select(
        "line_id", "hash", "block_hash", epoch_micros("loaded_at").alias("micros")
    )
    blocks = block_side.filter("is_block").select(
        col("line_id").alias("block_line_id"),
        "block_hash",
        "miner",
        epoch_micros("loaded_at").alias("block_micros"),
    )
    time_diff_micros = F.abs(col("micros") - col("block_micros"))
    return (
        skew_join(transactions, blocks, ["block_hash"])
        .filter(time_diff_micros <= SECONDS_PER_WEEK * MICROS_PER_SECOND)
        .select("line_id", "block_line_id", "hash", "block_hash", "miner")
    )


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    """Drop a transaction's null-padded placeholder row once it has a matching block."""
    match_count = count("block_line_id").over(Window.partitionBy("line_id"))
    counted_df = rows.withColumn("blocks", match_count)
    return counted_df.filter(
        col("block_line_id").isNotNull() | (col("blocks") == 0)
    ).drop("blocks")
