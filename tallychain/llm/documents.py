"""Shared helpers for reading document columns.

Each operator selects the columns it needs before adding its own, so other input columns never cause
name collisions. Null text is treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from tallychain.operators.ranking import first_per_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def version() -> Column:
    """Return a hash of the text, used as a deterministic tiebreaker for rows with the same id."""
    return xxhash64(text_or_empty()).alias("version")


def deduplicate_by_id(df: DataFrame, *tiebreakers: str) -> DataFrame:
    """Keep the row with the lowest :func:`version` per non-null ``doc_id`` and drop ``version``."""
    non_null_df = df.filter(col("doc_id").isNotNull())
    return first_per_key(non_null_df, ["doc_id"], ["version", *tiebreakers]).drop(
        "version"
    )


def null_safe_key(name: str) -> Column:
    """Build a null-safe join key from a column. The key sorts by code point with nulls last."""
    value = col(name).cast("string")
    return struct(value.isNull().alias("is_null"), value.alias("name"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), lambda x: func(x))[0]
