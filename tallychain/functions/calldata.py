"""Decoding of a transaction's hex call data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lower,
    substring,
    try_add,
    try_multiply,
    when,
)

from tallychain.functions import ColumnOrName, as_column
from tallychain.functions.amounts import AMOUNT_TYPE

# The selector of the standard token function transfer(address,uint256).
TOKEN_TRANSFER_SELECTOR = "0xa9059cbb"

_SELECTOR_LENGTH = 10
_WORD_DIGITS = 64


def selector(call_data: ColumnOrName) -> Column:
    """Return the lowercase function selector, or ``''`` if the call data has none."""
    prefix = substring(call_data, 1, _SELECTOR_LENGTH)
    return when(prefix.rlike(r"\A0x[0-9a-fA-F]{8}\z"), lower(prefix)).otherwise("")


def is_token_transfer(call_data: ColumnOrName) -> Column:
    """Check whether the call data is a token transfer with exactly two arguments."""
    pattern = rf"(?i)\A{TOKEN_TRANSFER_SELECTOR}[0-9a-f]{{{2 * _WORD_DIGITS}}}\z"
    return as_column(call_data).rlike(pattern)


def extract_argument(call_data: ColumnOrName, index: int) -> Column:
    """Extract the 64 hex digits of the argument at the zero-based ``index``."""
    return substring(
        call_data, _SELECTOR_LENGTH + index * _WORD_DIGITS + 1, _WORD_DIGITS
    )


def word_to_address(word: Column) -> Column:
    """Decode an address from the last 40 hex digits of an ABI word."""
    return concat(lit("0x"), lower(substring(word, 25, 40)))


def word_to_amount(word: Column) -> Column:
    """Decode an ABI word as an exact unsigned integer, or null if it exceeds 38 digits."""
    # ``conv`` is limited to 64 bits, and any 38-digit value fits in two 64-bit halves.
    high, low = (
        conv(substring(word, start, 16), 16, 10).cast(AMOUNT_TYPE) for start in (33, 49)
    )
    amount = try_add(try_multiply(high, lit(Decimal(2**64))), low)
    return when(word.startswith("0" * 32), amount)
