"""Top-N selection, globally or per key, without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tallychain.functions import ColumnOrName


def first_n_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``.

    If ``place`` is given, add a 1-based row number column with that name. Each task keeps a heap of
    ``limit`` rows, and only those rows are merged in the final task.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return (
        top_rows.withColumn(place, row_number().over(Window.orderBy(*order_by)))
        if place
        else top_rows
    )


def top_k(df: DataFrame, measure_col: str, key: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``measure_col`` with a 1-based ``rank``; ``key`` breaks ties."""
    return first_n_rows(df, [desc(measure_col), key], k, place="rank")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits one
    row per key, so even a key with a third of all rows shuffles very few. Unlike ``min_by`` on a
    struct, it also allows column pruning.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
