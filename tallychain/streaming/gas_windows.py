"""Gas price statistics over one-hour windows that slide every 15 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.amounts import safe_divide
from tallychain.functions.dates import utc_month, whole_epoch_seconds
from tallychain.sources.ledger import LINE_TABLE_SCHEMA
from tallychain.sources.lines import parse_transactions
from tallychain.storage.table import collect_distinct_months
from tallychain.streaming.arrivals import MAX_DELAY_SECONDS, is_too_late
from tallychain.streaming.job import StreamJob

WINDOW_SECONDS = 3_600
SLIDE_SECONDS = 900

WINDOW_SCHEMA = (
    "lead bigint, tx_count bigint, total_gas_price decimal(38,0), max_gas_price decimal(38,0), "
    "start_time bigint, month string"
)


class GasPriceWindows(StreamJob):
    """Compute gas price count, average and maximum per sliding window. Assumes in-order delivery.

    A window is emitted on its first record and updated until the watermark passes it. Records more
    than seven days late are routed to a side output, available through :meth:`late_lines`.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.windows = self._table("windows", WINDOW_SCHEMA, "month")

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        transactions = parse_transactions(
            transaction_lines.withColumn("text", col("line"))
        )
        priced_df = transactions.filter(col("gas_price").isNotNull())
        windows = _aggregate_windows(priced_df.filter(~is_too_late()))
        late_df = priced_df.filter(is_too_late()).withColumnRenamed("text", "line")
        return {
            "windows": self._each_batch(windows, self._revise, mode="update"),
            "late": self._to_files(
                late_df.select("line_id", "loaded_at", "line"), "late"
            ),
        }

    def _revise(self, updates_df: DataFrame, batch_id: str) -> None:
        months = collect_distinct_months(updates_df)
        existing_df = self.windows.read(month=months)
        unchanged_df = existing_df.join(updates_df, ["start_time", "lead"], "left_anti")
        self.windows.replace(
            updates_df.unionByName(unchanged_df), batch_id, month=months
        )

    def late_lines(self) -> DataFrame:
        """Return the raw lines excluded from the aggregation for arriving too late."""
        return self._from_files("late", LINE_TABLE_SCHEMA)

    def result(self) -> DataFrame:
        return (
            self.windows.read()
            .groupBy("start_time")
            .agg(
                F.sum("tx_count").alias("tx_count"),
                safe_divide(F.sum("total_gas_price"), F.sum("tx_count")).alias(
                    "avg_gas_price"
                ),
                F.max("max_gas_price").alias("max_gas_price"),
            )
        )


def _aggregate_windows(on_time_df: DataFrame) -> DataFrame:
    """Aggregate by window ``start_time`` and ``lead``, which is 0 unless a record is future-dated.

    A single far-future timestamp would advance the watermark past all valid records. So an event
    time later than its ingestion time is shifted back by whole slide intervals and grouped by that
    offset (``lead``), and its windows are then shifted forward again. This keeps the watermark from
    passing any on-time record.
    """
    seconds_ahead = greatest(
        col("block_timestamp") - whole_epoch_seconds("loaded_at"), lit(0)
    )
    window = F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    return (
        on_time_df.withColumn(
            "lead", ceil(seconds_ahead / SLIDE_SECONDS) * SLIDE_SECONDS
        )
        .select(
            timestamp_seconds(col("block_timestamp") - col("lead")).alias("event_time"),
            "lead",
            "gas_price",
        )
        .withWatermark("event_time", f"{MAX_DELAY_SECONDS + SLIDE_SECONDS} seconds")
        .groupBy(window, "lead")
        .agg(
            count("*").alias("tx_count"),
            F.sum("gas_price").alias("total_gas_price"),
            F.max("gas_price").alias("max_gas_price"),
        )
        .withColumn("start_time", unix_seconds("window.start") + col("lead"))
        .withColumn("month", utc_month("start_time"))
        .drop("window")
    )
