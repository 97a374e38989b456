"""Streaming ingestion of transactions into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.dates import utc_month
from tallychain.sources.layouts import TRANSACTIONS
from tallychain.sources.lines import VALID, classify_lines
from tallychain.sources.quarantine import (
    get_valid_records,
    get_rejected_lines,
    nullify_valid_raw_lines,
)
from tallychain.storage.keyed import KeyedTable
from tallychain.storage.scratch import materialize
from tallychain.streaming.arrivals import deduplicate_arrivals
from tallychain.streaming.job import StreamJob

TRANSACTION_SCHEMA = (
    "hash string, line_id bigint, from_address string, to_address string, value decimal(38,0), "
    "block_timestamp bigint, month string"
)


class TransactionIngest(StreamJob):
    """Ingest the first record per hash, partitioned by month. Assumes in-order delivery.

    Invalid lines and those without a hash go to ``quarantine`` with a rejection reason. The narrow
    ``hashes`` table is used to deduplicate across batches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.transactions = self._table("transactions", TRANSACTION_SCHEMA, "month")
        self.hashes = KeyedTable(
            spark, f"{folder}/hashes", ["hash"], schema="hash string"
        )
        self.quarantine = self._table(
            "quarantine", "line_id bigint, line string, reason string"
        )

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        outcome = col("outcome")
        is_missing_hash = (outcome == VALID) & (col("hash") == "")
        classified_df = classify_lines(transaction_lines, TRANSACTIONS).select(
            "hash",
            "line_id",
            "from_address",
            "to_address",
            "value",
            "block_timestamp",
            utc_month("block_timestamp").alias("month"),
            "loaded_at",
            "line",
            when(is_missing_hash, "no_hash").otherwise(outcome).alias("outcome"),
        )
        return {
            "transactions": self._each_batch(
                nullify_valid_raw_lines(classified_df), self._append
            )
        }

    def _append(self, classified_df: DataFrame, batch_id: str) -> None:
        # Rebalance to avoid writing one small file of rejected lines per task.
        self.quarantine.append(
            get_rejected_lines(classified_df).hint("rebalance"), batch_id
        )
        new_df = materialize(
            deduplicate_arrivals(get_valid_records(classified_df), self.hashes)
        )
        # Write hashes last: if the job stops between writes, the retry treats the same rows as new.
        self.transactions.append(new_df, batch_id)
        self.hashes.append(new_df.select("hash"), batch_id)

    def result(self) -> DataFrame:
        return self.transactions.read()
