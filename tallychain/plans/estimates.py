"""Sketches and samples: low-cost approximations with known error bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    shiftright,
    xxhash64,
    year,
)

from tallychain.functions.amounts import as_double, safe_divide
from tallychain.functions.dates import enclosing_periods, utc_day
from tallychain.operators.scans import row_number, add_running_aggregates
from tallychain.storage.scratch import materialize

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
VALUE_PERCENTILES = (10, 25, 50, 75, 90, 99)
# The rank error of an estimated quantile is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error of an estimated count is below 0.1% of the row count.
HEAVY_HITTER_COUNTERS = 3_000

_SAMPLE_HASH_BUCKET_BITS = 10


def monthly_address_sketches(transactions: DataFrame) -> DataFrame:
    """Return each month's exact ``tx_count`` and mergeable sender and recipient HLL sketches."""

    def build_sketch(address_col: str) -> Column:
        return hll_sketch_agg(nullif(address_col, lit("")), SKETCH_BITS)

    return transactions.groupBy("month").agg(
        count("*").alias("tx_count"),
        build_sketch("from_address").alias("senders"),
        build_sketch("to_address").alias("recipients"),
    )


def approx_active_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders and recipients per month, per year and overall from sketches."""
    return (
        sketches.withColumn("period", explode(enclosing_periods("month")))
        .groupBy("period")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("senders"),
            hll_sketch_estimate(hll_union_agg("recipients")).alias("recipients"),
        )
    )


def approx_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of positive values, using one bounded-size sketch per month."""
    probabilities = [percent / 100 for percent in VALUE_PERCENTILES]
    estimates = percentile_approx(as_double("value"), probabilities, QUANTILE_ACCURACY)
    return (
        transactions.filter(col("value") > 0)
        .groupBy("month")
        .agg(count("*").alias("tx_count"), estimates.alias("estimates"))
        .select("month", "tx_count", posexplode("estimates").alias("place", "estimate"))
        .select(
            "month",
            get(lit(list(VALUE_PERCENTILES)), "place").alias("percent"),
            "tx_count",
            "estimate",
        )
    )


def approx_heavy_recipients(transactions: DataFrame) -> DataFrame:
    """Find recipients of at least 1% of a year's transactions using a frequent-items sketch.

    The reporting threshold is an estimated 0.75%, so every recipient with at least 1% is included
    and every recipient below 0.5% is excluded.
    """
    # At most 200 addresses can each have a 0.5% share.
    top_recipients = call_function(
        "approx_top_k", col("to_address"), lit(200), lit(HEAVY_HITTER_COUNTERS)
    )
    return (
        transactions.filter(col("to_address") != "")
        .groupBy(year(utc_day("block_timestamp")).alias("year"))
        .agg(top_recipients.alias("leaders"), count("*").alias("year_count"))
        .select(
            "year", inline("leaders").alias("address", "estimated_count"), "year_count"
        )
        .filter(col("estimated_count") >= 0.0075 * col("year_count"))
    )


def monthly_transaction_sample(
    transactions: DataFrame,
    downsample_factor: int = 100,
    min_sample_size: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible simple random sample per month, with weights summing to its row count.

    The rows with the lowest seeded hashes of ``line_id`` are selected. A histogram of the hashes
    gives a cutoff for each month, so only slightly more rows than the sample need to be sorted.
    """
    sample_hash = xxhash64("line_id", lit(seed))
    hashed_transactions = transactions.select(
        "line_id", "month", "to_address", "value"
    ).withColumns(
        {
            "ticket": sample_hash,
            "bucket": shiftright(sample_hash, 64 - _SAMPLE_HASH_BUCKET_BITS),
        }
    )
    month_window = Window.partitionBy("month")
    population_size = F.sum("count").over(month_window)
    sample_size = least(
        population_size,
        greatest(ceil(population_size / downsample_factor), lit(min_sample_size)),
    )
    cutoffs = (
        hashed_transactions.groupBy("month", "bucket")
        .count()
        .select(
            "month",
            "bucket",
            population_size.alias("size"),
            sample_size.alias("quota"),
            F.sum("count").over(month_window.orderBy("bucket")).alias("drawn"),
        )
        .filter(col("drawn") >= col("quota"))
        .groupBy("month", "size", "quota")
        .agg(F.min("bucket").alias("last_bucket"))
    )
    # Safe to broadcast: there is only one cutoff per calendar month.
    candidates = materialize(
        hashed_transactions.join(broadcast(cutoffs), "month").filter(
            col("bucket") <= col("last_bucket")
        )
    )
    return (
        add_running_aggregates(
            candidates, ["month"], ["ticket", "line_id"], place=row_number()
        )
        .filter(col("place") <= col("quota"))
        .select(
            "line_id",
            "month",
            "to_address",
            "value",
            safe_divide("size", "quota").alias("weight"),
        )
    )
