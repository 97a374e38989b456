"""String helpers for addresses, URL hosts and report formatting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sort_array,
    to_json,
    translate,
    trim,
    when,
)

from tallychain.functions import ColumnOrName, as_column


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only ASCII letters, so Unicode homoglyphs remain distinct."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def fold_address(address: ColumnOrName) -> Column:
    """Normalize an address by trimming spaces and lowercasing ASCII letters."""
    return ascii_lower(trim(address))


def is_canonical_address(address: ColumnOrName) -> Column:
    """Check whether an address is exactly ``0x`` followed by 40 lowercase hex digits."""
    return as_column(address).rlike(r"\A0x[0-9a-f]{40}\z")


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase host from a user-entered URL, without scheme, port or leading ``www.``."""
    return regexp_extract(
        ascii_lower(url), r"\A(?:https?://)?+(?:www\.)?+([^/?#:]*)", 1
    )


def distinct_non_empty_strings(items: ColumnOrName) -> Column:
    """Deduplicate an array and sort it in ascending order, dropping nulls and empty strings."""
    return sort_array(array_except(items, array(lit(""), lit(None))))


def to_json_array(*items: ColumnOrName | tuple) -> Column:
    """Encode columns of mixed types as one JSON array. A tuple becomes a nested array."""
    return to_json(_to_variant(items))


def _to_variant(item: ColumnOrName | tuple) -> Column:
    value = (
        array(*map(_to_variant, item)) if isinstance(item, tuple) else as_column(item)
    )
    return value.cast("variant")


def format_report_line(address: ColumnOrName, total: ColumnOrName) -> Column:
    """Format a ranking report row as ``address,total``."""
    return concat_ws(",", address, as_column(total).cast("string"))
