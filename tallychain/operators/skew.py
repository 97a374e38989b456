"""Detection of keys too large for one task, so that only they incur skew-handling overhead."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col

from tallychain.operators.sizing import fits_single_partition, get_shuffle_partitions
from tallychain.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

_SAMPLE_FRACTION = 0.01


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill several shuffle partitions, or ``None`` if there are none.

    ``_lanes`` holds the number of partitions each key needs. There are fewer hot keys than
    partitions, so the result can always be broadcast. The keys are estimated from a sample, which
    only affects how rows are routed and never changes query results.
    """
    if fits_single_partition(df):
        return None
    key_counts = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    row_fraction = col("count") / key_counts.select(F.sum("count")).scalar()
    partitions_needed = ceil(row_fraction * get_shuffle_partitions(df)).alias("_lanes")
    hot_keys_df = materialize(
        key_counts.select(*keys, partitions_needed).filter(col("_lanes") > 1)
    )
    return None if hot_keys_df.isEmpty() else hot_keys_df


def transform_with_skew_split(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    The two transforms must be equivalent, and ``df`` should be materialized.
    """
    hot_keys_df = hot_keys(df, keys)
    if hot_keys_df is None:
        return ordinary(df)
    non_skewed_df, skewed_df = (
        df.join(broadcast(hot_keys_df), list(keys), how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(non_skewed_df).unionByName(hot(skewed_df))
