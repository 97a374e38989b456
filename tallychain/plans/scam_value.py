"""Value sent to reported scams, counted once per scam line that lists the recipient.

These reports do not clean or deduplicate the scam list: a duplicated line counts twice, and a line
with an empty address matches contract creation transactions. :mod:`tallychain.plans.scam_flows`
counts each payment once per scam instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    row_number,
    sort_array,
    when,
)

from tallychain.functions.amounts import (
    CHART_DIVISOR,
    as_double,
    coalesce_zero,
    safe_divide,
    scale_value,
)
from tallychain.functions.text import fold_address
from tallychain.operators.joins import join_small_lookup
from tallychain.operators.ranking import top_k
from tallychain.plans.rankings import DEFAULT_TOP_K
from tallychain.plans.totals import aggregate_by_recipient, filter_by_recipients
from tallychain.sources.views import get_scam_address_pairs


def scam_payments(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Return the reports' detail rows: one per transaction and scam line listing its recipient."""
    payments = transactions.select(
        "line_id", col("to_address").alias("address"), "from_address", "value", "month"
    ).filter(col("value").isNotNull())
    scam_reports = scams.select(
        col("line_id").alias("scam_line_id"), "scam_id", "category", "address"
    )
    return join_small_lookup(payments, scam_reports, ["address"]).select(
        "line_id", *scam_reports.columns, "from_address", "value", "month"
    )


def scam_value_by_month_category(
    transactions: DataFrame, scams: DataFrame, divisor: float = CHART_DIVISOR
) -> DataFrame:
    """Return the value sent to each scam category per month, in units of ``divisor``."""
    return _aggregate_scam_payments(transactions, scams, "category", ["month"]).select(
        "month",
        "category",
        scale_value("total_value", divisor).alias("value_scaled"),
        "tx_count",
    )


def scam_takings(
    transactions: DataFrame, scams: DataFrame, divisor: float = CHART_DIVISOR
) -> DataFrame:
    """Return the total value sent to each scam's addresses, both exact and in units of ``divisor``."""
    scaled_value = scale_value("total_value", divisor)
    return _aggregate_scam_payments(transactions, scams, "scam_id").withColumn(
        "value_scaled", scaled_value
    )


def scam_value_by_id(
    transactions: DataFrame,
    scams: DataFrame,
    k: int | None = None,
    divisor: float = CHART_DIVISOR,
) -> DataFrame:
    """Return the scaled value sent to each scam, optionally limited to the top ``k`` by value."""
    scam_totals = scam_takings(transactions, scams, divisor)
    if k is not None:
        scam_totals = top_k(scam_totals, "total_value", "scam_id", k)
    return scam_totals.select("scam_id", "value_scaled", "tx_count")


def most_lucrative_scams(
    transactions: DataFrame, scams: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` scams by value received, with all reported categories and statuses."""
    labels = scams.groupBy("scam_id").agg(
        sort_array(collect_set("category")).alias("categories"),
        sort_array(collect_set("status")).alias("statuses"),
    )
    labelled_totals = scam_takings(transactions, scams).join(labels, "scam_id")
    return top_k(labelled_totals, "total_value", "scam_id", k).select(
        "rank", "scam_id", "value_scaled", "tx_count", "categories", "statuses"
    )


def scam_category_trends(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Return each category's monthly value received, with its share, rank and running total."""
    month_window = Window.partitionBy("month")
    category_window = Window.partitionBy("category").orderBy("month")
    return _aggregate_scam_payments(transactions, scams, "category", ["month"]).select(
        "month",
        "category",
        scale_value("total_value").alias("value_scaled"),
        safe_divide("total_value", F.sum("total_value").over(month_window)).alias(
            "month_share"
        ),
        row_number()
        .over(month_window.orderBy(desc("total_value"), "category"))
        .alias("month_rank"),
        scale_value(F.sum("total_value").over(category_window)).alias("running_scaled"),
    )


def scam_address_spelling_gap(transactions: DataFrame, scams: DataFrame) -> DataFrame:
    """Aggregate, per scam, payments that exact address matching misses due only to case or padding."""
    address_variants = (
        get_scam_address_pairs(scams)
        .groupBy("scam_id", fold_address("address").alias("folded"))
        .agg(collect_set("address").alias("spellings"))
        .filter(col("folded") != "")
    )
    normalized_matches = join_small_lookup(
        transactions.withColumn("folded", fold_address("to_address")),
        address_variants.select("folded").distinct(),
        ["folded"],
        "left_semi",
    )
    is_exact_match = array_contains("spellings", col("address"))

    def sum_if(condition: Column, column_name: str) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column_name))))

    return (
        aggregate_by_recipient(normalized_matches, "value", "folded")
        .join(address_variants, "folded")
        .groupBy("scam_id")
        .agg(
            sum_if(~is_exact_match, "tx_count").alias("missed_count"),
            as_double(sum_if(~is_exact_match, "total_value")).alias("missed_value"),
            sum_if(is_exact_match, "tx_count").alias("exact_count"),
            as_double(sum_if(is_exact_match, "total_value")).alias("exact_value"),
        )
        .filter(col("missed_count") > 0)
    )


def _aggregate_scam_payments(
    transactions: DataFrame,
    scams: DataFrame,
    group_column: str,
    period_columns: Sequence[str] = (),
) -> DataFrame:
    """Return exact ``total_value`` and ``tx_count`` per period and ``group_column`` of the scam list.

    Both sides are pre-aggregated and the totals multiplied by the line count to avoid join fan-out.
    """
    line_counts = scams.groupBy("address", group_column).agg(count("*").alias("lines"))
    return (
        aggregate_by_recipient(
            filter_by_recipients(transactions, scams), "value", *period_columns
        )
        .join(line_counts, "address")
        .groupBy(*period_columns, group_column)
        .agg(
            F.sum(col("total_value") * col("lines")).alias("total_value"),
            F.sum(col("tx_count") * col("lines")).alias("tx_count"),
        )
    )
