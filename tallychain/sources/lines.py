"""Read, validate and parse export lines in batch or streaming mode.

The input is any DataFrame with the raw text in a ``line`` column; other columns, such as
``line_id`` and ``loaded_at``, are passed through.

Spark's CSV reader is unsuitable here. It interprets quotes, converts empty strings to null, and
skips field count validation once columns are pruned, so the lines it keeps depend on the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_size, col, explode, lit, when

from tallychain.functions.dates import utc_month
from tallychain.functions.parsing import split_fields
from tallychain.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS, Layout

VALID = "valid"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text lines from a file, folder or glob on any Hadoop file system."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def with_fields(
    lines: DataFrame, split_fn: Callable[[Column], Column] = split_fields
) -> DataFrame:
    """Split each line into the array column ``fields``.

    Exploding a single-element array prevents the optimizer from inlining the split into every
    pushed-down predicate, so each line is split exactly once.
    """
    return lines.withColumn("fields", explode(array(split_fn(col("line")))))


def is_blank(line: Column) -> Column:
    """Check whether a line is null or empty."""
    return line.isNull() | (line == "")


def filter_valid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the lines that match the layout, with their raw ``fields``. Duplicates are kept."""
    return with_fields(lines).filter(
        _has_expected_field_count(layout) & _has_required_field(layout)
    )


def classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line into typed fields and an ``outcome``: ``valid`` or the rejection reason."""
    outcome = (
        when(is_blank(col("line")), "blank")
        .when(~_has_expected_field_count(layout), "field_count")
        .when(~_has_required_field(layout), "bad_number")
        .otherwise(VALID)
    )
    return with_fields(lines).select(
        *lines.columns, *_build_typed_columns(layout), outcome.alias("outcome")
    )


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse valid lines into typed rows. Unparseable numbers become null."""
    passthrough_columns = [name for name in lines.columns if name != "line"]
    return filter_valid_lines(lines, layout).select(
        *passthrough_columns, *_build_typed_columns(layout)
    )


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse valid transaction lines and add their UTC ``month``."""
    return parse_lines(lines, TRANSACTIONS).withColumn(
        "month", utc_month("block_timestamp")
    )


def parse_blocks(lines: DataFrame) -> DataFrame:
    """Parse valid block lines and add their UTC ``month`` (null for an unparseable timestamp)."""
    return parse_lines(lines, BLOCKS).withColumn("month", utc_month("block_time"))


def parse_contracts(lines: DataFrame) -> DataFrame:
    """Parse valid contract lines. Lines with a quoted signature list fail the field count check."""
    return parse_lines(lines, CONTRACTS)


def parse_scams(lines: DataFrame) -> DataFrame:
    """Parse valid scam lines, each of which pairs a reported scam with an address."""
    return parse_lines(lines, SCAMS)


def _build_typed_columns(layout: Layout) -> list[Column]:
    return [field.typed.alias(field.name) for field in layout.fields]


def _has_expected_field_count(layout: Layout) -> Column:
    return array_size("fields") == layout.width


def _has_required_field(layout: Layout) -> Column:
    return layout[layout.required].typed.isNotNull() if layout.required else lit(True)
