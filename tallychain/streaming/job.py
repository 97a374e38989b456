"""Base class for streaming jobs: checkpointing, triggers and archive replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallychain.operators.sizing import estimate_partition_count
from tallychain.session import bind_to_session, clone_session
from tallychain.sources.inbox import Inbox
from tallychain.sources.replay import BATCH_COUNT, replay_deliveries
from tallychain.storage.location import Location
from tallychain.storage.scratch import materialize, new_scratch_folder, scratch_scope
from tallychain.storage.table import Table


class StreamJob(ABC):
    """A job that reads streams of ``line_id, loaded_at, line`` and writes tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last committed batch."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Trigger a micro-batch every ``interval``, or if unset, process available data and stop.

        ``state_partitions`` defaults to the session's shuffle partitions. Spark fixes the number at
        a job's first start, and each partition writes a few files per batch. The queries run in a
        separate session, so monitor them through the returned handles.
        """
        existing_entries = Location(self.spark, self.folder).names()
        if existing_entries and "checkpoints" not in existing_entries:
            # Batch IDs would restart at 0, and the tables would skip them as already committed.
            raise ValueError(
                f"{self.folder} is not empty but has no checkpoints to resume from"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.folder}/checkpoints"
        # No job waits for a watermark to emit rows, so no-data micro-batches are unnecessary.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        session = clone_session(self.spark, settings)
        writers = self.writers(
            *(bind_to_session(stream, session) for stream in streams)
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{checkpoint_dir}/{name}"
            )
            for name, writer in writers.items()
        ]

    def run(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Call :meth:`start` and await termination. If one query fails, stop the others."""
        active_queries = self.start(
            *streams, interval=interval, state_partitions=state_partitions
        )
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def replay(
        self, *tables: DataFrame, num_deliveries: int = BATCH_COUNT
    ) -> DataFrame:
        """Run a new job over archived line tables, one delivery at a time, and return its result."""
        with scratch_scope(self.spark):
            inboxes = [
                Inbox(self.spark, new_scratch_folder(self.spark, "inbox").uri)
                for _ in tables
            ]
            streams = [inbox.stream() for inbox in inboxes]
            for _ in replay_deliveries(tables, inboxes, num_deliveries):
                self.run(*streams, state_partitions=estimate_partition_count(tables[0]))
        return self.result()

    def _table(self, name: str, schema: str, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by, schema)

    def _to_files(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends through Spark's built-in exactly-once file sink."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def _from_files(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch and its ID to ``write_batch``.

        A batch may be replayed after a restart. Each batch is materialized first, which commits the
        streaming state even if ``write_batch`` skips it as already processed. It also lets
        ``write_batch`` read the rows repeatedly, in a session with adaptive query execution.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(
                    materialize(batch_df, reader=self.spark), f"batch-{batch_id}"
                )

        return df.writeStream.outputMode(mode).foreachBatch(process_batch)
