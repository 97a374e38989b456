"""Arithmetic on amounts.

Amounts are integers in base units and can exceed 64 bits. They are summed as decimals, so totals
do not depend on partitioning, and are cast to double only in the final step.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tallychain.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(38,0)"
UNITS_PER_COIN = Decimal(10**18)
# Scale factor for charting scam proceeds: one chart unit is 100 coins.
CHART_DIVISOR = 1e20


def as_double(amount: ColumnOrName) -> Column:
    """Cast an exact amount to the nearest double."""
    return as_column(amount).cast("double")


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with zero, preserving the column's type."""
    return coalesce(value, lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the divisor is zero or null."""
    return try_divide(as_double(dividend), as_double(divisor))


def scale_value(amount: ColumnOrName, divisor: float = CHART_DIVISOR) -> Column:
    """Rescale an amount. Uses doubles because decimal division keeps only six decimal places."""
    return as_double(amount) / float(divisor)


def to_coins(amount: ColumnOrName) -> Column:
    """Convert an amount from base units to coins."""
    return scale_value(amount, float(UNITS_PER_COIN))


def sum_of_products(weight: ColumnOrName, amount: ColumnOrName) -> Column:
    """Aggregate the sum of ``weight * amount`` as a double, for integer weights.

    The products can exceed 38 digits, so whole coins and remainders are summed separately.
    """
    weight = as_column(weight)
    amount = as_column(amount)
    remainder = amount % UNITS_PER_COIN
    coins = ((amount - remainder) / UNITS_PER_COIN).cast(AMOUNT_TYPE)
    weighted_coin_sum = as_double(F.sum(weight * coins))
    return weighted_coin_sum * float(UNITS_PER_COIN) + as_double(
        F.sum(weight * remainder)
    )
