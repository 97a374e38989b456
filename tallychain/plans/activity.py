"""Ledger activity metrics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, explode, lit, when

from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide
from tallychain.functions.dates import enclosing_periods, utc_day
from tallychain.operators.daily import fill_missing_days
from tallychain.plans.totals import aggregate_totals
from tallychain.sources.views import get_scam_addresses


def monthly_transaction_count(transactions: DataFrame) -> DataFrame:
    """Count transactions per month, omitting months with none."""
    return aggregate_totals(transactions, "month").select("month", "tx_count")


def monthly_average_value(transactions: DataFrame) -> DataFrame:
    """Average the parseable values per month, including zeros and omitting months with no values."""
    return (
        aggregate_totals(transactions, "month")
        .filter(col("value_count") > 0)
        .select("month", safe_divide("total_value", "value_count").alias("avg_value"))
    )


def daily_activity_series(transactions: DataFrame) -> DataFrame:
    """Return daily transaction counts and value over the full date range, including inactive days.

    ``avg_count_7d`` is the trailing 7-day average count, over fewer days at the start of the
    series. The unpartitioned windows process one row per calendar day, regardless of ledger size.
    """
    day_window = Window.orderBy("day")
    daily_totals = aggregate_totals(
        transactions.select(utc_day("block_timestamp").alias("day"), "value"), "day"
    )
    return (
        fill_missing_days(daily_totals)
        .select(
            "day",
            coalesce_zero("tx_count").alias("tx_count"),
            as_double(coalesce_zero("total_value")).alias("total_value"),
        )
        .withColumn("avg_count_7d", avg("tx_count").over(day_window.rowsBetween(-6, 0)))
        .withColumn("running_count", F.sum("tx_count").over(day_window))
    )


def activity_by_recipient_kind(
    transactions: DataFrame, catalog: DataFrame, scams: DataFrame
) -> DataFrame:
    """Aggregate activity by recipient kind per month, per year and overall.

    Each recipient is classified as the first match among ``creation``, ``scam``, ``contract`` and
    ``account``. The kind ``all`` is the total of the four.
    """
    contracts = catalog.select(
        col("address").alias("to_address"), lit(True).alias("is_code")
    )
    scam_addresses = get_scam_addresses(scams, "to_address").withColumn(
        "is_scam", lit(True)
    )
    recipient_kind = (
        when(col("to_address") == "", "creation")
        .when(col("is_scam"), "scam")
        .when(col("is_code"), "contract")
        .otherwise("account")
    )
    recipient_periods = (
        aggregate_totals(transactions, "to_address", "month")
        .join(contracts, "to_address", "left")
        .join(scam_addresses, "to_address", "left")
        .withColumn("kind", recipient_kind)
        .withColumn("period", explode(enclosing_periods("month")))
    )
    return (
        aggregate_totals(recipient_periods, "to_address", "kind", "period")
        .withColumn("kind", explode(array("kind", lit("all"))))
        .groupBy("period", "kind")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            as_double(F.sum("total_value")).alias("total_value"),
            count_if(col("to_address") != "").alias("recipient_count"),
        )
    )
