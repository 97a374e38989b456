"""Size estimates for choosing an execution strategy without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows are several times larger in a shuffle than in Parquet.
_SIZE_EXPANSION_FACTOR = 8
_SHORT_LIST_BYTES = 32 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_in_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_small_lookup(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that broadcasting it always beats shuffling the ledger.

    Always false if broadcast joins are disabled in the session.
    """
    broadcast_enabled = _get_sql_conf(df).autoBroadcastJoinThreshold() >= 0
    return broadcast_enabled and _estimate_size_in_bytes(df) <= _SHORT_LIST_BYTES


def fits_single_partition(df: DataFrame) -> bool:
    """Whether the rows would fill less than ``spark.sql.adaptive.advisoryPartitionSizeInBytes``."""
    return _estimate_task_count(df) == 1


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the session of ``df``."""
    return _get_sql_conf(df).numShufflePartitions()


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for stages that adaptive query execution cannot tune.

    The count uses every core and keeps tasks small, capped at the session's shuffle partitions.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(get_shuffle_partitions(df), max(_estimate_task_count(df), num_cores))


def _estimate_task_count(df: DataFrame) -> int:
    advisory_size = df.sparkSession.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    java_utils = getattr(
        df.sparkSession._jvm, "org.apache.spark.network.util.JavaUtils"
    )
    return (
        _estimate_size_in_bytes(df)
        * _SIZE_EXPANSION_FACTOR
        // java_utils.byteStringAsBytes(advisory_size)
        + 1
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size scaled by the projected columns."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
