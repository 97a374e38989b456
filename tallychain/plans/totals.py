"""Sum and count aggregations shared by all periodic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallychain.functions.amounts import AMOUNT_TYPE
from tallychain.operators.joins import join_small_lookup

# Maps each transaction measure to the column names of its exact sum and non-null count.
MEASURES = {
    "value": ("total_value", "value_count"),
    "gas": ("total_gas", "gas_count"),
    "gas_price": ("total_gas_price", "price_count"),
}


def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``tx_count`` and the sum and count of each measure in ``df``, grouped by ``keys``.

    Accepts transactions or this function's own output at a finer grain, so several reports can
    share one scan of an export. Sums that the caller does not use are never computed.
    """
    if "tx_count" in df.columns:
        column_names = [
            "tx_count",
            *(name for pair in MEASURES.values() for name in pair),
        ]
        agg_exprs = [
            F.sum(name).alias(name) for name in column_names if name in df.columns
        ]
    else:
        agg_exprs = [count("*").alias("tx_count")]
        for measure, (sum_col, count_col) in MEASURES.items():
            if measure in df.columns:
                # Widen gas too, so that a single outlier cannot overflow an unused sum.
                exact_sum = F.sum(col(measure).cast(AMOUNT_TYPE))
                agg_exprs += [exact_sum.alias(sum_col), count(measure).alias(count_col)]
    return df.groupBy(*keys).agg(*agg_exprs)


def aggregate_measure(df: DataFrame, measure: str, *keys: str) -> DataFrame:
    """Compute one measure's sum and ``tx_count`` per key, ignoring rows where it is null."""
    sum_col, count_col = MEASURES[measure]
    totals = aggregate_totals(df, *keys).filter(col(count_col) > 0)
    return totals.select(*keys, sum_col, col(count_col).alias("tx_count"))


def value_by_recipient(transactions: DataFrame) -> DataFrame:
    """Return the exact value received per address. An empty address denotes contract creation."""
    return aggregate_by_recipient(transactions, "value")


def gas_by_recipient_month(transactions: DataFrame) -> DataFrame:
    """Return the exact total gas per recipient and month."""
    return aggregate_by_recipient(transactions, "gas", "month")


def aggregate_by_recipient(
    transactions: DataFrame, measure: str, *keys: str
) -> DataFrame:
    """Apply :func:`aggregate_measure` per recipient.

    The recipient column is renamed to ``address`` to match the join key of the lookup tables.
    """
    totals = aggregate_measure(transactions, measure, "to_address", *keys)
    return totals.withColumnRenamed("to_address", "address")


def filter_by_recipients(transactions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join transactions to a small lookup table, matching the recipient to ``address``.

    If the lookup can be broadcast, unmatched rows are dropped without being shuffled.
    """
    recipients = lookup.select(col("address").alias("to_address")).distinct()
    return join_small_lookup(transactions, recipients, ["to_address"], "left_semi")
