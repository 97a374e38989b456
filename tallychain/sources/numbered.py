"""Read text exports with sequential line numbers, for archiving and locating invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tallychain.functions.dates import utc_timestamp
from tallychain.operators.joins import skew_join
from tallychain.operators.scans import running, add_running_aggregates
from tallychain.storage.scratch import materialize

_FILE_SPLIT_COLUMNS = ("modified_at", "file", "split_start")


def scan_numbered_lines(
    spark: SparkSession, path: str, first_line_id: int = 1
) -> DataFrame:
    """Read a text file, folder or glob as ``line_id``, ``loaded_at`` and ``line``.

    ``loaded_at`` is the file's modification time in UTC. Lines are numbered consecutively across
    files, ordered by modification time and then by file path.

    A line's number is its position within its file split plus the line count of all preceding
    splits, so the lines themselves are never shuffled.
    """
    # File splits depend on the executors available at read time, so materialize a single scan.
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_modification_time").alias("modified_at"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets_df = add_running_aggregates(
        splits_df, [], _FILE_SPLIT_COLUMNS, lines_so_far=running(F.sum, "lines")
    ).select(
        *_FILE_SPLIT_COLUMNS,
        (col("lines_so_far") - col("last") + first_line_id - 1).alias("offset"),
    )
    return skew_join(lines_df, materialize(offsets_df), _FILE_SPLIT_COLUMNS).select(
        (col("serial") + col("offset")).alias("line_id"),
        utc_timestamp("modified_at").alias("loaded_at"),
        "line",
    )
