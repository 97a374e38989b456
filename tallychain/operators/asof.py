"""As-of join: match each row to the nearest earlier or later row with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, col, desc, struct, xxhash64

from tallychain.operators.scans import running, add_running_aggregates


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the last right row at or before its ``time_col``, as struct ``match``.

    With ``forward``, match the first row at or after it instead. Ties between right rows are broken
    by their remaining columns. ``match`` is null for unmatched rows. ``time_col`` must not be null.

    The inputs are unioned and sorted, and a running aggregate propagates the nearest right row, so
    the cost scales with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    unioned = left.withColumn("_tie_break", xxhash64(*left.columns)).unionByName(
        right.select(*keys, time_col, struct(time_col, *value_cols).alias("_offer")),
        allowMissingColumns=True,
    )
    # Right rows have a null tie-breaker, so they sort before left rows with the same time.
    order_by = [
        desc(time_col) if forward else asc(time_col),
        asc_nulls_first("_tie_break"),
        "_offer",
    ]
    nearest_match = running(F.min if forward else F.max, "_offer")
    return (
        add_running_aggregates(unioned, keys, order_by, match=nearest_match)
        .filter(col("_offer").isNull())
        .select(*left.columns, "match")
    )
