"""Reports on miner activity, fee income and block production trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from tallychain.functions.amounts import AMOUNT_TYPE, as_double, safe_divide
from tallychain.operators.joins import skew_join
from tallychain.operators.ranking import top_k
from tallychain.operators.scans import with_global_ranks
from tallychain.plans.rankings import DEFAULT_TOP_K
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize


def size_by_miner(blocks: DataFrame) -> DataFrame:
    """Return total block size and count per miner, including fork blocks and duplicate lines."""
    return blocks.groupBy("miner").agg(
        F.sum("size").alias("total_size"), count("*").alias("block_count")
    )


def top_miners_by_size(blocks: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` miners by total block size in bytes."""
    ranked = top_k(size_by_miner(blocks), "total_size", "miner", k)
    return ranked.select("rank", "miner", "total_size")


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Return each miner's total size, block count, size share, and ranks by size and count."""
    miners = materialize(size_by_miner(blocks))
    return with_global_ranks(
        miners, size_rank="total_size", count_rank="block_count"
    ).select(
        "miner",
        "total_size",
        "block_count",
        safe_divide("total_size", miners.select(F.sum("total_size")).scalar()).alias(
            "size_share"
        ),
        "size_rank",
        "count_rank",
    )


def mining_concentration(blocks: DataFrame) -> DataFrame:
    """Measure the concentration of block production among miners per month.

    ``concentration`` is the sum of the miners' squared shares (the Herfindahl index), and
    ``majority_miners`` is the minimum number of miners that together produced over half the blocks.
    """
    # Group miners with the same block count into tiers. A month of n blocks has fewer than
    # sqrt(2n) tiers, which keeps the window partitions small.
    tiers = (
        latest(blocks)
        .filter(col("month").isNotNull() & (col("miner") != ""))
        .groupBy("month", "miner")
        .agg(count("*").alias("each"))
        .groupBy("month", "each")
        .agg(count("*").alias("miners"), F.min("miner").alias("first_miner"))
    )
    blocks_per_miner = col("each")
    miner_count = col("miners")
    month_window = Window.partitionBy("month")
    majority_threshold = (
        floor(F.sum(blocks_per_miner * miner_count).over(month_window) / 2) + 1
    )
    higher_tier_blocks = (
        F.sum(blocks_per_miner * miner_count).over(
            month_window.orderBy(blocks_per_miner.desc())
        )
        - blocks_per_miner * miner_count
    )
    miners_needed = greatest(
        lit(0),
        least(
            miner_count,
            ceil((majority_threshold - higher_tier_blocks) / blocks_per_miner),
        ),
    )
    block_count = F.sum(blocks_per_miner * miner_count)
    return (
        tiers.withColumn("needed", miners_needed)
        .groupBy("month")
        .agg(
            block_count.alias("block_count"),
            F.sum(miner_count).alias("miner_count"),
            max_by("first_miner", blocks_per_miner).alias("top_miner"),
            safe_divide(F.max(blocks_per_miner), block_count).alias("top_share"),
            safe_divide(
                F.sum(as_double(blocks_per_miner) * blocks_per_miner * miner_count),
                block_count**2,
            ).alias("concentration"),
            F.sum("needed").alias("majority_miners"),
        )
    )


def miner_fee_income(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Sum the exact fees (gas times gas price) offered to each miner per month.

    The join key is the block hash, so fork blocks with the same number never share transactions.
    """
    fees_by_block = (
        latest(transactions)
        .filter(col("gas").isNotNull() & col("gas_price").isNotNull())
        .groupBy("block_hash", "month")
        .agg(
            F.sum(col("gas") * col("gas_price")).alias("fee"),
            count("*").alias("tx_count"),
        )
    )
    block_miners = latest(blocks).select(col("hash").alias("block_hash"), "miner")
    return (
        fees_by_block.join(block_miners, "block_hash")
        .groupBy("miner", "month")
        .agg(
            F.sum("fee").alias("total_fee"),
            F.sum("tx_count").alias("tx_count"),
            count("*").alias("block_count"),
        )
    )


def miner_payouts(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return monthly payouts and distinct payee counts per miner. Many payees suggest a pool."""
    miners = size_by_miner(blocks).select(col("miner").alias("from_address"))
    payments = transfers.select("from_address", "to_address", "month", "value")
    return (
        skew_join(payments, materialize(miners), ["from_address"], "left_semi")
        .groupBy(col("from_address").alias("miner"), "month")
        .agg(
            count("*").alias("payout_count"),
            count_distinct("to_address").alias("payee_count"),
            as_double(F.sum("value")).alias("total_value"),
        )
    )


def block_production_trends(blocks: DataFrame) -> DataFrame:
    """Return monthly gas utilization and mean block size, difficulty and interval in seconds."""
    timestamped_blocks = materialize(
        latest(blocks)
        .filter(col("block_time").isNotNull())
        .drop("line_id", "loaded_at", "number", "miner", "total_difficulty")
    )
    parent_blocks = timestamped_blocks.select(
        col("hash").alias("parent_hash"), col("block_time").alias("parent_time")
    )
    has_gas_metrics = col("gas_used").isNotNull() & (col("gas_limit") > 0)
    total_gas_used, total_gas_limit = (
        F.sum(when(has_gas_metrics, col(name).cast(AMOUNT_TYPE)))
        for name in ("gas_used", "gas_limit")
    )
    return (
        skew_join(timestamped_blocks, parent_blocks, ["parent_hash"], "left")
        .groupBy("month")
        .agg(
            count("*").alias("block_count"),
            count_if(col("transaction_count") == 0).alias("empty_blocks"),
            avg("size").alias("avg_size"),
            safe_divide(F.sum("difficulty"), count("difficulty")).alias(
                "avg_difficulty"
            ),
            safe_divide(total_gas_used, total_gas_limit).alias("fullness"),
            avg(col("block_time") - col("parent_time")).alias("avg_interval"),
        )
    )
