"""Running balances for accounts with incomplete history, where outflows may exceed inflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from tallychain.operators.scans import (
    Scanner,
    preceding,
    running,
    add_running_aggregates_in_passes,
)
from tallychain.storage.scratch import materialize


def with_balances(
    legs: DataFrame, account_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the exact balance ``before`` and ``after`` each leg, and the running total ``received``.

    ``legs`` must be materialized and have a ``value`` and an ``incoming`` flag. An overdraft is
    treated as externally funded: the balance is floored at 0 and later inflows are not reduced.
    """
    return materialize(
        add_running_aggregates_in_passes(legs, [account_col], order_by, balance_passes)
    )


def balance_passes(legs: DataFrame, scanned: Scanner) -> DataFrame:
    """Apply the scan passes of :func:`with_balances`, for use in a scan with additional passes."""
    is_incoming = col("incoming")
    value = col("value")
    # Spark's unary minus keeps only 34 digits of a decimal; subtraction keeps all 38.
    delta = when(is_incoming, value).otherwise(0 - value)
    with_totals = scanned(
        legs,
        net=running(F.sum, delta),
        received=running(F.sum, when(is_incoming, value).otherwise(0)),
    )
    # The largest overdraft so far equals the total implied external funding.
    with_min_net = scanned(with_totals, lowest=preceding(F.min, "net"))
    before = col("net") - delta - least("lowest", lit(0))
    after = greatest(before + delta, lit(0))
    return with_min_net.select(
        *legs.columns, "received", before.alias("before"), after.alias("after")
    )
