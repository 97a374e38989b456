"""Contract rankings by value received.

Transactions are always aggregated by recipient before joining to a contract list. This avoids
skew: a contract that receives a third of all traffic enters the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from tallychain.functions.amounts import as_double, safe_divide
from tallychain.functions.dates import month_index
from tallychain.operators.joins import skew_join
from tallychain.operators.ranking import top_k
from tallychain.operators.scans import row_number, add_running_aggregates
from tallychain.plans.totals import aggregate_by_recipient, value_by_recipient
from tallychain.storage.scratch import materialize

DEFAULT_TOP_K = 10


def count_lines_by_address(contracts: DataFrame) -> DataFrame:
    """Count lines per ``address``. The result has unique keys, so joining to it causes no fan-out."""
    return contracts.groupBy("address").agg(count("*").alias("listings"))


def contract_totals(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract line with the exact value its address received, if it received any."""
    return skew_join(contracts, value_by_recipient(transactions), ["address"]).select(
        col("line_id").alias("contract_line_id"), "address", "total_value", "tx_count"
    )


def top_contracts_by_value(
    transactions: DataFrame, contracts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` listings by value received. A contract listed twice takes two ranks."""
    contract_values = value_by_recipient(transactions).join(
        count_lines_by_address(contracts), "address"
    )
    listings = top_k(contract_values, "total_value", "address", k).withColumn(
        "listing", explode(sequence(lit(1), least("listings", lit(k))))
    )
    return top_k(listings, "total_value", "address", k).select(
        "rank", "address", as_double("total_value").alias("total_value")
    )


def contract_ranking_with_recovered(
    transactions: DataFrame, catalog: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Rank paid catalog contracts by value; ``missed`` flags those dropped by plain-split parsing."""
    paid_contracts = (
        value_by_recipient(transactions)
        .join(catalog, "address", "left_semi")
        .join(count_lines_by_address(contracts), "address", "left")
    )
    return add_running_aggregates(
        paid_contracts, [], [desc("total_value"), "address"], rank=row_number()
    ).select(
        "address",
        "rank",
        as_double("total_value").alias("total_value"),
        "tx_count",
        col("listings").isNull().alias("missed"),
    )


def monthly_top_contracts(
    transactions: DataFrame, contracts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each month's top ``k`` contracts with their value share and previous month's rank.

    To avoid sorting a full month, the previous rank is the count of contracts ranked at least as high.
    """
    monthly_values = materialize(
        aggregate_by_recipient(transactions, "value", "month")
        .join(count_lines_by_address(contracts), "address", "left_semi")
        .select("month", month_index("month").alias("number"), "address", "total_value")
    )
    rank_window = Window.partitionBy("month").orderBy(desc("total_value"), "address")
    # The broadcasts below stay small because each has at most k rows per month.
    top_contracts = materialize(
        monthly_values.withColumn("rank", F.row_number().over(rank_window)).filter(
            col("rank") <= k
        )
    )
    join_keys = ["number", "address"]
    previous_month = monthly_values.select(
        (col("number") + 1).alias("number"),
        "address",
        struct((0 - col("total_value")).alias("less"), "address").alias("standing"),
    )
    previous_sort_keys = previous_month.join(
        broadcast(top_contracts), join_keys, "left_semi"
    ).toDF(*join_keys, "own")
    previous_ranks = (
        previous_month.drop("address")
        .join(broadcast(previous_sort_keys), "number")
        .groupBy(*join_keys)
        .agg(count_if(col("standing") <= col("own")).alias("previous_rank"))
    )
    month_totals = monthly_values.groupBy("month").agg(
        F.sum("total_value").alias("month_total")
    )
    return (
        top_contracts.join(broadcast(month_totals), "month")
        .join(broadcast(previous_ranks), join_keys, "left")
        .select(
            "month",
            "rank",
            "address",
            as_double("total_value").alias("total_value"),
            safe_divide("total_value", "month_total").alias("share"),
            "previous_rank",
        )
    )
