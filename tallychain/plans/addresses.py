"""Address inflows and outflows, sender retention and value concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from tallychain.functions.amounts import (
    as_double,
    coalesce_zero,
    safe_divide,
    sum_of_products,
)
from tallychain.functions.dates import month_index
from tallychain.operators.scans import (
    group_size,
    row_number,
    running,
    add_running_aggregates,
    add_running_aggregates_by_group_size,
)
from tallychain.sources.views import LEDGER_ORDER, explode_transfer_legs
from tallychain.storage.scratch import materialize


def address_flow_summary(transfers: DataFrame) -> DataFrame:
    """Summarize each address's exact inflow and outflow, counterparty count and active period."""
    is_incoming = col("incoming")
    value = col("value")
    in_value = coalesce_zero(F.sum(when(is_incoming, value)))
    out_value = coalesce_zero(F.sum(when(~is_incoming, value)))
    return (
        explode_transfer_legs(transfers)
        .groupBy("address")
        .agg(
            count_if(is_incoming).alias("in_count"),
            in_value.alias("in_value"),
            count_if(~is_incoming).alias("out_count"),
            out_value.alias("out_value"),
            (in_value - out_value).alias("net_value"),
            count_distinct("counterparty").alias("counterparties"),
            F.min("block_timestamp").alias("first_time"),
            F.max("block_timestamp").alias("last_time"),
        )
    )


def address_statements(transfers: DataFrame) -> DataFrame:
    """Return each address's transfers with a running net value in ledger order, excluding fees."""
    # Spark's unary minus keeps only 34 digits of a decimal; subtraction keeps all 38.
    delta = when(col("incoming"), col("value")).otherwise(0 - col("value"))
    projected_transfers = materialize(
        transfers.select("from_address", "to_address", "value", *LEDGER_ORDER)
    )
    return add_running_aggregates_by_group_size(
        explode_transfer_legs(projected_transfers).select(
            "address", *LEDGER_ORDER, delta.alias("delta")
        ),
        ["address"],
        [asc_nulls_last(name) for name in LEDGER_ORDER],
        position=row_number(),
        running_net=running(F.sum, "delta"),
    ).select("address", "hash", "position", "delta", "running_net")


def sender_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly sender retention, with cohorts defined by first active month."""
    # After deduplication, a sender has at most one row per calendar month.
    sender_months = transactions.filter(col("from_address") != "").select(
        "from_address", "month"
    )
    cohort_month = F.min("month").over(Window.partitionBy("from_address"))
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_month"))
    return (
        sender_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_senders"))
        .select(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
            "active_senders",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", safe_divide("active_senders", "cohort_size"))
    )


def recipient_value_concentration(transfers: DataFrame) -> DataFrame:
    """Compute the monthly Gini coefficient of value received and the top 1% of recipients' share."""
    recipient_totals = transfers.groupBy("month", "to_address").agg(
        F.sum("value").alias("value")
    )
    rank = col("place")
    recipient_count = col("count")
    total_value = F.sum("value")
    in_top_percent = (recipient_count - rank) * 100 < recipient_count
    return (
        add_running_aggregates(
            recipient_totals,
            ["month"],
            ["value", "to_address"],
            place=row_number(),
            count=group_size(),
        )
        .groupBy("month")
        .agg(
            count("*").alias("recipient_count"),
            as_double(total_value).alias("total_value"),
            safe_divide(
                sum_of_products(2 * rank - recipient_count - 1, "value"),
                count("*") * as_double(total_value),
            ).alias("gini"),
            safe_divide(F.sum(when(in_top_percent, col("value"))), total_value).alias(
                "top_percent_share"
            ),
        )
    )
