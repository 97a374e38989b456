"""Parse raw text into fields and numbers.

Every value parser returns null for invalid input, whether or not ANSI mode is enabled. Spark's casts
accept more than the exports allow (control characters, non-ASCII digits, ``1d``, ``NaN``), so each
cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tallychain.functions.amounts import AMOUNT_TYPE

# 9999-12-31T23:59:59Z, the last second with a four-digit year.
MAX_EPOCH_SECONDS = 253_402_300_799

_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_QUOTED_OR_BARE_FIELD = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def _matches_signed_number(text: Column, number_pattern: str) -> Column:
    """Check whether the text matches ``number_pattern``, allowing a sign and surrounding whitespace."""
    return text.rlike(rf"\A\s*+[+-]?+(?:{number_pattern})\s*+\z")


def split_fields(line: Column) -> Column:
    """Split on every comma, even inside quotes, and keep trailing empty fields."""
    return split(line, ",", -1)


def split_quoted_fields(line: Column) -> Column:
    """Split on commas outside double quotes, stopping at the first field with malformed quoting.

    Fields keep their quotes, so a line is well formed if and only if rejoining them reproduces it.
    """
    return regexp_extract_all(concat(line, lit(",")), lit(_QUOTED_OR_BARE_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip a well-formed field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting decimal notation such as ``5.0``."""
    return when(_matches_signed_number(text, "[0-9]++"), text.try_cast("long"))


def to_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds within the years 1970 to 9999."""
    seconds = text.try_cast("long")
    return when(
        _matches_signed_number(text, "[0-9]++") & seconds.between(0, MAX_EPOCH_SECONDS),
        seconds,
    )


def to_amount(text: Column) -> Column:
    """Parse an amount of up to 38 digits, rounding to the nearest integer (ties away from zero)."""
    is_castable = _matches_signed_number(
        text, rf"{_MANTISSA}(?:[eE][+-]?+0*[0-9]{{1,4}})?+"
    )
    # The cast rejects ``0e99`` and would take minutes on ``1e-999999999``; treat both as zero.
    rounds_to_zero = _matches_signed_number(
        text, rf"(?:0++\.?+0*+|\.0++)[eE][+-]?+[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{5,}}+"
    )
    return coalesce(
        when(is_castable, text.try_cast(AMOUNT_TYPE)),
        when(rounds_to_zero, lit(0).cast(AMOUNT_TYPE)),
    )


def to_finite_double(text: Column) -> Column:
    """Parse a finite double with an optional fractional part and exponent."""
    number = text.try_cast("double")
    is_well_formed = _matches_signed_number(
        text, rf"{_MANTISSA}(?:[eE][+-]?+[0-9]++)?+"
    )
    return when(is_well_formed & (F.abs(number) < float("inf")), number)


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring ASCII case."""
    return when(text.rlike(r"(?i)\Atrue\z"), True).when(
        text.rlike(r"(?i)\Afalse\z"), False
    )
