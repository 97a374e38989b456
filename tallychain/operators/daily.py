"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(df: DataFrame, longest_gap: int | None = None) -> DataFrame:
    """Add a row of nulls for each missing ``day`` between the first and the last.

    Gaps longer than ``longest_gap`` days are not filled. The input has one row per day, so the
    unpartitioned window is bounded by the date range, regardless of the underlying data volume.
    """
    missing_days = datediff(lead("day").over(Window.orderBy("day")), "day") - 1
    if longest_gap is not None:
        missing_days = when(missing_days <= longest_gap, missing_days)
    is_original = col("_days_after") == 0
    return (
        df.withColumn("_missing_days", coalesce(missing_days, lit(0)))
        .withColumn("_days_after", explode(sequence(lit(0), "_missing_days")))
        .select(
            date_add("day", "_days_after").alias("day"),
            *(
                when(is_original, col(name)).alias(name)
                for name in df.columns
                if name != "day"
            ),
        )
    )
