"""Backfill helpers that convert archived tables back into input files and batches.

Report jobs read text exports, merge jobs take batches and streaming jobs watch an inbox. To
rebuild their output, all archived rows are replayed unchanged in the format each job expects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    pmod,
    regexp_extract,
    row_number,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from tallychain.functions.amounts import coalesce_zero
from tallychain.functions.dates import epoch_micros, utc_timestamp
from tallychain.operators.sizing import estimate_partition_count, get_shuffle_partitions
from tallychain.sources.inbox import Inbox
from tallychain.sources.saved_series import SERIES
from tallychain.storage.scratch import new_scratch_folder

BATCH_COUNT = 3

_FILES_PER_LOT = 50_000
_FILES_PER_DIRECTORY = 2_000


def restore_export(lines: DataFrame) -> str:
    """Write a line table as a folder of text files in scratch space and return its path."""
    folder = new_scratch_folder(lines.sparkSession, "export")
    lines.select("line").write.text(folder.uri)
    return folder.uri


def stage_series_batches(archived_df: DataFrame) -> list[DataFrame]:
    """Stage archived arrays in batches, with a bucket (``shelf``) and file index (``slot``) each.

    Spark keeps a scan's full file listing in memory, so each batch (``lot``) is limited to a number
    of files that can safely be loaded together. A bucket is one folder within a batch's series.
    Folders are created, committed and listed sequentially, so there must be far fewer folders than
    files.
    """
    spark = archived_df.sparkSession
    series_df = archived_df.filter(col("series").isin(*SERIES))
    num_files = series_df.count()
    num_batches = num_files // _FILES_PER_LOT + 1
    num_writers = min(
        get_shuffle_partitions(archived_df), spark.sparkContext.defaultParallelism
    )
    num_buckets = max(num_writers, num_files // num_batches // _FILES_PER_DIRECTORY)
    bucket_id = pmod(xxhash64("file_id"), num_batches * num_buckets).cast("int")
    file_index = (
        row_number().over(
            Window.partitionBy("lot", "series", "shelf").orderBy("file_id")
        )
        - 1
    )
    bucketed_df = series_df.withColumns(
        {"lot": floor(bucket_id / num_buckets), "shelf": bucket_id % num_buckets}
    )
    staged_df = bucketed_df.withColumn("slot", file_index)

    root = new_scratch_folder(spark, "lots")
    staged_df.write.partitionBy("lot").parquet(root.uri)
    folders = [root / f"lot={batch_index}" for batch_index in range(num_batches)]
    for folder in folders:
        folder.make_folder()
    schema = staged_df.drop("lot").schema
    return [spark.read.schema(schema).parquet(folder.uri) for folder in folders]


def restore_series_files(staged_df: DataFrame) -> dict[str, str]:
    """Write each staged array to a scratch file and return a mapping of folder URI to series."""
    root = new_scratch_folder(staged_df.sparkSession, "series")
    partitioned_df = staged_df.select(
        "series", "shelf", "slot", "body"
    ).repartitionById(estimate_partition_count(staged_df), "shelf")
    if root.mounted_path:
        _write_to_mount(partitioned_df, root.mounted_path)
    else:
        # One task writes a whole bucket and numbers its files from 0, so file numbers match `slot`.
        sorted_df = partitioned_df.sortWithinPartitions("series", "shelf", "slot").drop(
            "slot"
        )
        sorted_df.write.option("maxRecordsPerFile", 1).partitionBy(
            "series", "shelf"
        ).text(root.uri)
    folders = {series: root / f"series={series}" for series in SERIES}
    for folder in folders.values():
        folder.make_folder()
    return {folder.uri: series for series, folder in folders.items()}


def with_archived_metadata(restored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Join files from :func:`restore_series_files` to their archived ID, run ID and save time."""
    path_pattern = r"/shelf=(\d+)/[^/]*\.c(\d+)\.txt\z"
    bucket, file_index = (
        regexp_extract("path", path_pattern, group).cast("int") for group in (1, 2)
    )
    keyed_df = restored_df.select(
        "series", bucket.alias("shelf"), file_index.alias("slot"), "body"
    )
    joined_df = keyed_df.join(staged_df.drop("body"), ["series", "shelf", "slot"])
    return joined_df.select("file_id", "series", "body", "run_id", "saved_at")


def split_into_batches(
    df: DataFrame, column: str, count: int = BATCH_COUNT
) -> dict[str, DataFrame]:
    """Split rows by ascending ranges of a non-null time or integer column, keyed by batch ID."""
    predicates = _build_range_predicates(df, column, count)
    return {
        f"batch-{index}": df.filter(predicate)
        for index, predicate in enumerate(predicates)
    }


def replay_deliveries(
    tables: Sequence[DataFrame], inboxes: Sequence[Inbox], count: int = BATCH_COUNT
) -> Iterator[int]:
    """Replay line tables into their inboxes in ``loaded_at`` order, one period per iteration.

    All tables share the same period boundaries. Yields the number of remaining deliveries.
    """
    predicates = _build_range_predicates(tables[0], "loaded_at", count)
    period = coalesce(
        *(when(predicate, index) for index, predicate in enumerate(predicates))
    )
    staging_folders = [
        new_scratch_folder(lines.sparkSession, "waiting") for lines in tables
    ]
    for lines, folder in zip(tables, staging_folders, strict=True):
        lines.withColumn("period", period).write.partitionBy("period").parquet(
            folder.uri
        )
    for index in range(count):
        for folder, inbox in zip(staging_folders, inboxes, strict=True):
            delivery = folder / f"period={index}"
            if delivery.exists():
                inbox.accept(delivery, f"period-{index}")
        yield count - index - 1


def _write_to_mount(staged_df: DataFrame, root: str) -> None:
    """Write files directly from tasks to a shared mount, mirroring Spark's text writer output.

    Without Hadoop's native library, Spark's writer spawns two ``chmod`` processes per local file.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        # Replace files atomically so that task retries never expose partial writes to readers.
        temp_name = f".{uuid4().hex}"
        for series, bucket, file_index, body in rows:
            folder = Path(root, f"series={series}", f"shelf={bucket}")
            folder.mkdir(parents=True, exist_ok=True)
            (folder / temp_name).write_bytes((body or b"") + b"\n")
            (folder / temp_name).replace(folder / f"part.c{file_index}.txt")

    staged_df.withColumn("body", col("body").cast("binary")).foreachPartition(
        write_partition
    )


def _build_range_predicates(df: DataFrame, column: str, count: int) -> list[Column]:
    """Build predicates that assign each row to exactly one of ``count`` equal-width ranges.

    Boundaries depend only on the column's min and max, so they are stable when a backfill resumes.
    """
    value = col(column)
    is_timestamp = df.schema[column].dataType == TimestampNTZType()
    numeric_value = epoch_micros(value) if is_timestamp else value
    min_value, max_value = df.select(
        coalesce_zero(F.min(numeric_value)), coalesce_zero(F.max(numeric_value))
    ).first()
    boundaries = [
        lit(min_value + (max_value - min_value) * step // count)
        for step in range(1, count)
    ]
    if is_timestamp:
        boundaries = [
            utc_timestamp(timestamp_micros(boundary)) for boundary in boundaries
        ]
    lower_predicates = [lit(True), *(value > boundary for boundary in boundaries)]
    upper_predicates = [*(value <= boundary for boundary in boundaries), lit(True)]
    return [
        lower & upper
        for lower, upper in zip(lower_predicates, upper_predicates, strict=True)
    ]
