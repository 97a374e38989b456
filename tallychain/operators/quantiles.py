"""Exact quantiles that never collect a large group's values into a single partition.

The p-quantile of n values is the value at rank ceil(p * n) in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number, when

from tallychain.operators.scans import overall, running, add_running_aggregates
from tallychain.operators.skew import transform_with_skew_split


def value_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and distinct value, with its ``frequency`` and any extra aggregates.

    Group the result by ``keys`` again and apply :func:`quantile`.
    """
    frequencies = df.groupBy(*keys, value_col).agg(
        count("*").alias("frequency"), *aggregates
    )
    return add_running_aggregates(
        frequencies,
        keys,
        [value_col],
        _at_or_below=running(F.sum, "frequency"),
        _population=overall(F.sum, "frequency"),
    )


def quantile(value_col: str, percent: int) -> Column:
    """Build a quantile aggregate over the output of :func:`value_frequencies`.

    Integer percentages avoid floating-point error in the rank.
    """
    reaches_rank = col("_at_or_below") * 100 >= col("_population") * percent
    return F.min(when(reaches_rank, col(value_col)))


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the lower ``median`` and the ``row_count`` for each key."""
    return (
        value_frequencies(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            quantile(value_col, 50).alias("median"),
            F.sum("frequency").alias("row_count"),
        )
    )


def with_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each group's :func:`medians` columns to its rows.

    Intended for materialized input in which most groups are small.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def add_medians_by_window(non_skewed_df: DataFrame) -> DataFrame:
        upper_half = when(col("_place") * 2 >= col("row_count"), col(value_col))
        return (
            non_skewed_df.withColumn(
                "_place", row_number().over(ordered_window).cast("long")
            )
            .withColumn("row_count", count("*").over(group_window))
            .select(
                *non_skewed_df.columns,
                F.min(upper_half).over(group_window).alias("median"),
                "row_count",
            )
        )

    def add_medians_by_join(skewed_df: DataFrame) -> DataFrame:
        # Safe to broadcast: there is only one row per hot key.
        return skewed_df.join(
            broadcast(medians(skewed_df, keys, value_col)), list(keys)
        )

    return transform_with_skew_split(
        df, keys, ordinary=add_medians_by_window, hot=add_medians_by_join
    )
