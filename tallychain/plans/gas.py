"""Gas price and contract gas reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, least, lit, try_multiply

from tallychain.functions.amounts import (
    AMOUNT_TYPE,
    as_double,
    coalesce_zero,
    safe_divide,
    sum_of_products,
)
from tallychain.operators.joins import skew_join
from tallychain.operators.quantiles import value_frequencies, quantile, with_medians
from tallychain.operators.ranking import top_k
from tallychain.plans.rankings import DEFAULT_TOP_K, count_lines_by_address
from tallychain.plans.totals import (
    gas_by_recipient_month,
    aggregate_measure,
    aggregate_totals,
    value_by_recipient,
)
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize

PRICE_PERCENTILES = (10, 50, 90, 99)
UTILIZATION_BUCKET_COUNT = 10


def monthly_gas_price(transactions: DataFrame) -> DataFrame:
    """Return the sum, count and unweighted mean of valid gas prices per month."""
    return aggregate_measure(transactions, "gas_price", "month").select(
        "month",
        as_double("total_gas_price").alias("total_gas_price"),
        "tx_count",
        safe_divide("total_gas_price", "tx_count").alias("avg_gas_price"),
    )


def monthly_contract_gas(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate gas for transactions to contracts by month. A contract listed twice counts twice."""
    return (
        gas_by_recipient_month(transactions)
        .join(count_lines_by_address(contracts), "address")
        .groupBy("month")
        .agg(
            F.sum(col("total_gas") * col("listings")).cast("long").alias("total_gas"),
            F.sum(col("tx_count") * col("listings")).alias("tx_count"),
        )
        .withColumn("avg_gas", safe_divide("total_gas", "tx_count"))
    )


def contract_gas_by_month(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Break down :func:`monthly_contract_gas` into one row per contract line and month."""
    return skew_join(
        contracts, gas_by_recipient_month(transactions), ["address"]
    ).select(
        col("line_id").alias("contract_line_id"),
        "month",
        "address",
        col("total_gas").cast("long"),
        "tx_count",
    )


def top_contract_gas_vs_average(
    transactions: DataFrame, contracts: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compare monthly mean gas for the top ``k`` contracts by value received with all contracts."""
    contract_addresses = count_lines_by_address(contracts).withColumnRenamed(
        "address", "to_address"
    )
    calls = transactions.select("to_address", "month", "value", "gas")
    totals = materialize(
        aggregate_totals(calls, "to_address", "month").join(
            contract_addresses, "to_address", "left_semi"
        )
    )
    top_contracts = top_k(
        value_by_recipient(totals), "total_value", "address", k
    ).select("address", "rank")
    monthly_baseline = aggregate_measure(totals, "gas", "month").select(
        "month", safe_divide("total_gas", "tx_count").alias("all_avg_gas")
    )
    avg_gas = safe_divide("total_gas", "tx_count")
    return (
        gas_by_recipient_month(
            totals.join(
                top_contracts, col("to_address") == top_contracts.address, "left_semi"
            )
        )
        .join(top_contracts, "address")
        .join(monthly_baseline, "month")
        .select(
            "address",
            "month",
            "rank",
            "tx_count",
            avg_gas.alias("avg_gas"),
            "all_avg_gas",
            safe_divide(avg_gas, "all_avg_gas").alias("gas_ratio"),
        )
    )


def monthly_gas_price_quantiles(transactions: DataFrame) -> DataFrame:
    """Return exact gas price quantiles and the gas-weighted mean price per month."""
    priced_transactions = transactions.filter(col("gas_price").isNotNull())
    total_gas = F.sum(col("gas").cast(AMOUNT_TYPE)).alias("gas")
    return (
        value_frequencies(priced_transactions, ["month"], "gas_price", total_gas)
        .groupBy("month")
        .agg(
            F.sum("frequency").alias("tx_count"),
            *(
                quantile("gas_price", percentile).alias(f"p{percentile}")
                for percentile in PRICE_PERCENTILES
            ),
            safe_divide(sum_of_products("gas", "gas_price"), F.sum("gas")).alias(
                "weighted_mean"
            ),
        )
    )


def gas_price_overpayments(
    transactions: DataFrame, factor: int = 10, min_block_size: int = 5
) -> DataFrame:
    """Find transactions that offered at least ``factor`` times their block's median gas price.

    Only positive prices count, and blocks with fewer than ``min_block_size`` of them are skipped.
    ``excess_fee`` is the extra fee relative to the median price, or null if it overflows 38 digits.
    """
    price = col("gas_price")
    priced_transactions = materialize(
        latest(transactions)
        .filter((price > 0) & (col("block_hash") != ""))
        .select("hash", "block_hash", "from_address", "gas", "gas_price")
    )
    return (
        with_medians(priced_transactions, ["block_hash"], "gas_price")
        .withColumnRenamed("median", "block_median")
        .filter(col("row_count") >= min_block_size)
        .filter(price >= try_multiply("block_median", lit(factor)))
        .select(
            "hash",
            "block_hash",
            "from_address",
            "gas_price",
            "block_median",
            try_multiply("gas", price - col("block_median")).alias("excess_fee"),
        )
    )


def gas_price_by_block_fullness(
    transactions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return mean gas price per month and gas utilization bucket, from 0 (< 10%) to 9 (>= 90%)."""
    gas_used = col("gas_used")
    gas_limit = col("gas_limit")
    raw_bucket = call_function(
        "div",
        least(gas_used, gas_limit).cast(AMOUNT_TYPE) * UTILIZATION_BUCKET_COUNT,
        gas_limit,
    )
    bucket = least(raw_bucket, lit(UTILIZATION_BUCKET_COUNT - 1)).cast("int")
    return (
        latest(blocks)
        .filter(col("month").isNotNull() & (gas_limit > 0) & (gas_used >= 0))
        .withColumnRenamed("hash", "block_hash")
        .join(
            aggregate_measure(latest(transactions), "gas_price", "block_hash"),
            "block_hash",
            "left",
        )
        .groupBy("month", bucket.alias("band"))
        .agg(
            count("*").alias("block_count"),
            coalesce_zero(F.sum("tx_count")).alias("tx_count"),
            safe_divide(F.sum("total_gas_price"), F.sum("tx_count")).alias(
                "avg_gas_price"
            ),
        )
    )
