"""UTC date arithmetic that is independent of the session time zone.

No intermediate value is a time-zone-aware timestamp: dates are computed as days since the epoch,
and month strings are derived from those dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_dt_interval,
    substring,
    unix_micros,
    when,
)

from tallychain.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
MICROS_PER_SECOND = 1_000_000
ALL_TIME = "all"


def utc_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC month formatted as ``YYYY-MM``."""
    return month_of(utc_day(epoch_seconds))


def month_of(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of a ``YYYY-MM`` month, or null if the month is invalid."""
    month = as_column(month)
    is_valid_month = month.rlike(r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z")
    return when(is_valid_month, month.try_cast("date"))


def month_index(month: ColumnOrName) -> Column:
    """Convert ``YYYY-MM`` to an integer index in which consecutive months differ by one."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def enclosing_periods(month: ColumnOrName) -> Column:
    """Return a month's rollup periods: the month, its year and all time."""
    return array(month, substring(month, 1, 4), lit(ALL_TIME))


def utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    seconds = unix_micros(timestamp).cast("decimal(19,0)") / MICROS_PER_SECOND
    return _unix_epoch() + make_dt_interval(secs=seconds)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return (_seconds_since_epoch(timestamp) * MICROS_PER_SECOND).cast("long")


def whole_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch seconds, rounding down."""
    return floor(_seconds_since_epoch(timestamp)).cast("long")


def _seconds_since_epoch(timestamp: ColumnOrName) -> Column:
    return (as_column(timestamp) - _unix_epoch()).cast("decimal(19,6)")


def _unix_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
