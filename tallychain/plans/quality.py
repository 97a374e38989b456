"""Data quality checks for missing or late export data. Review these before relying on a report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide
from tallychain.functions.dates import SECONDS_PER_WEEK, utc_month, whole_epoch_seconds
from tallychain.operators.quantiles import value_frequencies, quantile
from tallychain.operators.ranking import first_n_rows
from tallychain.plans.totals import MEASURES
from tallychain.sources.layouts import TRANSACTIONS, Layout
from tallychain.sources.lines import classify_lines, filter_valid_lines
from tallychain.sources.views import latest

_SKETCH_BITS = 14


class InvalidMeasureError(ValueError):
    """Raised in strict mode when a valid transaction's value, gas or gas price cannot be parsed."""


def line_validation_audit(sources: Mapping[str, tuple[DataFrame, Layout]]) -> DataFrame:
    """Count lines per source and validation outcome, with the first line ID as an example."""

    def classify_source(source: str, lines: DataFrame, layout: Layout) -> DataFrame:
        classified = classify_lines(lines, layout)
        return classified.select(lit(source).alias("source"), "outcome", "line_id")

    source_line_count = F.sum("line_count").over(Window.partitionBy("source"))
    return (
        reduce(
            DataFrame.union,
            (classify_source(name, *source) for name, source in sources.items()),
        )
        .groupBy("source", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .withColumn("share", safe_divide("line_count", source_line_count))
    )


def export_field_profile(sources: Mapping[str, tuple[DataFrame, Layout]]) -> DataFrame:
    """Profile empty counts and byte sizes for each field of each source's valid lines.

    Fields are profiled as raw text. All metrics are exact except ``distinct_estimate``, a
    HyperLogLog estimate of the number of distinct non-empty values with a standard error under 1%.
    """

    def explode_fields(source: str, lines: DataFrame, layout: Layout) -> DataFrame:
        exploded = posexplode("fields").alias("position", "text")
        return filter_valid_lines(lines, layout).select(
            lit(source).alias("source"), exploded
        )

    field_bytes = octet_length("text").cast("long")
    sketch = hll_sketch_agg(when(field_bytes > 0, xxhash64("text")), _SKETCH_BITS)
    source_bytes = F.sum(F.sum(field_bytes)).over(Window.partitionBy("source"))
    return (
        reduce(
            DataFrame.union,
            (explode_fields(name, *source) for name, source in sources.items()),
        )
        .groupBy("source", "position")
        .agg(
            count("*").alias("line_count"),
            count_if(field_bytes == 0).alias("empty_count"),
            F.sum(field_bytes).alias("total_bytes"),
            F.max(field_bytes).alias("max_bytes"),
            safe_divide(F.sum(field_bytes), source_bytes).alias("byte_share"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def find_invalid_measures(transaction_lines: DataFrame) -> DataFrame:
    """Find unparseable value, gas and gas price fields in valid lines. Reports skip these fields."""

    def build_parse_error(name: str) -> Column:
        field = TRANSACTIONS[name]
        error = struct(lit(name).alias("field"), field.raw.alias("raw_text"))
        return when(field.typed.isNull(), error)

    line_id_columns = [name for name in transaction_lines.columns if name == "line_id"]
    return (
        filter_valid_lines(transaction_lines, TRANSACTIONS)
        .select(
            *line_id_columns, "fields", inline(array(*map(build_parse_error, MEASURES)))
        )
        .filter(col("field").isNotNull())
        .select(
            *line_id_columns,
            "field",
            "raw_text",
            utc_month(TRANSACTIONS["block_timestamp"].typed).alias("month"),
        )
    )


def validate_measures(transaction_lines: DataFrame) -> None:
    """Raise :class:`InvalidMeasureError` for the first :func:`find_invalid_measures` row, if any."""
    first_invalid = first_n_rows(
        find_invalid_measures(transaction_lines), ["line_id", "field"], 1
    ).first()
    if first_invalid:
        raise InvalidMeasureError(
            f"line {first_invalid.line_id}: cannot read {first_invalid.field} from {first_invalid.raw_text!r}"
        )


def late_arrival_profile(transactions: DataFrame) -> DataFrame:
    """Profile late-arriving lines per month to show when that month's reports became final.

    A line is late if it was loaded more than seven days after its block timestamp. ``settled_at``
    is the load time by which 99% of the month's lines had arrived.
    """
    delay = whole_epoch_seconds("loaded_at") - col("block_timestamp")
    load_stats = value_frequencies(
        transactions.withColumn("delay", delay),
        ["month"],
        "loaded_at",
        count_if(col("delay") > SECONDS_PER_WEEK).alias("late_count"),
        F.max("delay").alias("max_delay"),
    )
    return load_stats.groupBy("month").agg(
        F.sum("frequency").alias("line_count"),
        F.sum("late_count").alias("late_count"),
        F.max("max_delay").alias("max_delay"),
        quantile("loaded_at", 99).alias("settled_at"),
    )


def monthly_repeat_inflation(transactions: DataFrame) -> DataFrame:
    """Measure monthly overcounting in the standard reports, which do not deduplicate valid lines.

    ``current_count`` and ``current_value`` use only the latest line per hash. An inflation of 0.02
    means that the total over all lines is 2% higher than the deduplicated total.
    """
    # Pre-aggregate to one row per hash and month it appears in, however many duplicates it has.
    versions = transactions.groupBy("hash", "month").agg(
        count("*").alias("lines"),
        F.sum("value").alias("value"),
        F.max(struct("loaded_at", "line_id", "value")).alias("last"),
    )
    latest_version = F.max("last").over(Window.partitionBy("hash"))
    is_current = (col("hash") != "") & (col("last") == latest_version)
    line_count = F.sum("lines")
    current_count = count("current")
    line_value = coalesce_zero(F.sum("value"))
    current_value = coalesce_zero(F.sum("current.value"))
    return (
        versions.withColumn("current", when(is_current, col("last")))
        .groupBy("month")
        .agg(
            line_count.alias("line_count"),
            current_count.alias("current_count"),
            safe_divide(line_count - current_count, current_count).alias(
                "count_inflation"
            ),
            as_double(line_value).alias("line_value"),
            as_double(current_value).alias("current_value"),
            safe_divide(line_value - current_value, current_value).alias(
                "value_inflation"
            ),
        )
    )


def block_transaction_reconciliation(
    transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Find block hashes whose transaction counts differ between the two exports."""
    expected_counts = latest(blocks).select(
        col("hash").alias("block_hash"),
        col("transaction_count").alias("declared_count"),
        lit(True).alias("exported"),
    )
    actual_counts = (
        latest(transactions).groupBy("block_hash").agg(count("*").alias("found_count"))
    )
    declared_count = col("declared_count")
    found_count = coalesce_zero("found_count")
    mismatch_reason = (
        when(col("exported").isNull(), "missing_block")
        .when(declared_count.isNull(), "unknown_count")
        .when(found_count < declared_count, "too_few")
        .when(found_count > declared_count, "too_many")
    )
    return (
        expected_counts.join(actual_counts, "block_hash", "full")
        .select(
            "block_hash",
            mismatch_reason.alias("finding"),
            declared_count,
            found_count.alias("found_count"),
        )
        .filter(col("finding").isNotNull())
    )


def sender_nonce_audit(transactions: DataFrame) -> DataFrame:
    """Find senders with nonce gaps (missing transactions) or duplicates (conflicting ones)."""
    distinct_nonce_count = count_distinct("nonce")
    return (
        latest(transactions)
        .filter((col("from_address") != "") & (col("nonce") >= 0))
        .groupBy("from_address")
        .agg(
            count("*").alias("tx_count"),
            F.min("nonce").alias("min_nonce"),
            F.max("nonce").alias("max_nonce"),
            (F.max("nonce") - F.min("nonce") - (distinct_nonce_count - 1)).alias(
                "missing_count"
            ),
            (count("*") - distinct_nonce_count).alias("reused_count"),
        )
        .filter((col("missing_count") > 0) | (col("reused_count") > 0))
    )
