"""Sessionization of time intervals, for keys with any number of intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor


def merge_intervals(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's intervals (``start_time``, ``end_time``) that are at most ``max_gap`` apart.

    All other columns are summed. An event is a zero-length interval, and sessions are intervals
    too, so stored sessions and new events can be merged in a single call.

    Intervals that start in the same time bucket are at most ``max_gap`` seconds apart, so they
    always share a session. Pre-aggregating them leaves one row per key and bucket, regardless of
    the number of events.
    """
    measure_cols = [
        name
        for name in intervals.columns
        if name not in (key, "start_time", "end_time")
    ]

    def aggregate_intervals(df: DataFrame, group_expr: Column) -> DataFrame:
        totals = df.groupBy(key, group_expr).agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        return totals.select(*intervals.columns)

    time_window = Window.partitionBy(key).orderBy("start_time")
    previous_end = F.max("end_time").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        aggregate_intervals(intervals, floor(col("start_time") / (max_gap + 1)))
        .withColumn("_after_gap", col("start_time") - previous_end > max_gap)
        .withColumn("_session", count_if("_after_gap").over(time_window))
    )
    return aggregate_intervals(sessionized_df, col("_session"))
