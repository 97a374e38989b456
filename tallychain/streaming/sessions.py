"""Streaming sessionization of transactions by sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.amounts import as_double
from tallychain.functions.dates import whole_epoch_seconds
from tallychain.operators.sessions import merge_intervals
from tallychain.sources.lines import parse_transactions
from tallychain.streaming.arrivals import MAX_DELAY_SECONDS, is_too_late
from tallychain.streaming.job import StreamJob

SESSION_GAP_SECONDS = 1_800

SESSION_SCHEMA = (
    "from_address string, start_time bigint, end_time bigint, tx_count bigint, "
    "total_value decimal(38,0), state string"
)


class SenderSessions(StreamJob):
    """Sessionize transactions by sender with a 30-minute maximum gap. Assumes in-order delivery.

    A record up to seven days late can still extend a session or merge two; later ones are dropped.
    Sessions that such a record could affect are ``open`` and are merged with every micro-batch.
    Older ones move to the table's ``closed`` partition and are never rewritten.

    Spark's ``session_window`` would not emit a session until a week after it ended, and a single
    future-dated record would advance the watermark and cause all other records to be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = self._table("sessions", SESSION_SCHEMA, "state")

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        events = (
            parse_transactions(transaction_lines)
            .filter((col("from_address") != "") & ~is_too_late())
            .select(
                "from_address",
                col("block_timestamp").alias("start_time"),
                col("block_timestamp").alias("end_time"),
                lit(1).cast("long").alias("tx_count"),
                col("value").alias("total_value"),
                whole_epoch_seconds("loaded_at").alias("delivered"),
            )
        )
        return {"sessions": self._each_batch(events, self._merge)}

    def _merge(self, events: DataFrame, batch_id: str) -> None:
        max_ingestion_time = events.select(F.max("delivered")).first()[0] or 0
        intervals = events.drop("delivered")
        open_sessions = self.sessions.read(state={"open"}).drop("state")
        is_closed = (
            col("end_time")
            < max_ingestion_time - MAX_DELAY_SECONDS - SESSION_GAP_SECONDS
        )
        merged_df = merge_intervals(
            intervals.union(open_sessions), "from_address", SESSION_GAP_SECONDS
        )
        updates_df = merged_df.withColumn(
            "state", when(is_closed, "closed").otherwise("open")
        )
        self.sessions.replace(updates_df, batch_id, state={"open"})

    def result(self) -> DataFrame:
        sessions = self.sessions.read().drop("state")
        return sessions.withColumn("total_value", as_double("total_value"))
