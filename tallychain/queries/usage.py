"""Queries on activity, gas, mining and contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.jobs.extracts import save_address_sketches
from tallychain.plans import activity, contracts, estimates, gas, mining, rankings
from tallychain.sources.ledger import Ledger
from tallychain.storage.scratch import new_scratch_folder


def daily_activity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily transaction count and value, with a weekly mean and a running total."""
    ledger = Ledger(spark, folder)
    return activity.daily_activity_series(ledger.transactions)


def activity_by_recipient_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by period and recipient type: creation, scam, contract or account."""
    ledger = Ledger(spark, folder)
    return activity.activity_by_recipient_kind(
        ledger.transactions, ledger.catalog, ledger.scams
    )


def approx_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct senders and recipients per period from saved monthly sketches."""
    ledger = Ledger(spark, folder)
    sketches = save_address_sketches(
        ledger.transactions, new_scratch_folder(spark, "sketches").uri
    )
    return estimates.approx_active_addresses(sketches)


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate transaction value quantiles per month."""
    ledger = Ledger(spark, folder)
    return estimates.approx_value_quantiles(ledger.transactions)


def approx_heavy_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: recipients of at least 1% of a year's transactions."""
    ledger = Ledger(spark, folder)
    return estimates.approx_heavy_recipients(ledger.transactions)


def monthly_transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of each month's transactions."""
    ledger = Ledger(spark, folder)
    return estimates.monthly_transaction_sample(ledger.transactions)


def monthly_gas_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact gas price quantiles and the gas-weighted mean price per month."""
    ledger = Ledger(spark, folder)
    return gas.monthly_gas_price_quantiles(ledger.transactions)


def gas_price_overpayments(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions that offered ten times their block's median gas price."""
    ledger = Ledger(spark, folder)
    return gas.gas_price_overpayments(ledger.transactions)


def gas_price_by_block_fullness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean gas price per month and block utilization bucket."""
    ledger = Ledger(spark, folder)
    return gas.gas_price_by_block_fullness(ledger.transactions, ledger.blocks)


def contract_gas_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total gas per listed contract and month."""
    ledger = Ledger(spark, folder)
    return gas.contract_gas_by_month(ledger.transactions, ledger.contracts)


def top_contract_gas_vs_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the mean gas of the top ten contracts by value received with the overall mean."""
    ledger = Ledger(spark, folder)
    return gas.top_contract_gas_vs_average(ledger.transactions, ledger.contracts)


def miner_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each miner's total block size and block count, with a rank for each."""
    ledger = Ledger(spark, folder)
    return mining.miner_totals(ledger.blocks)


def mining_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of block production per month."""
    ledger = Ledger(spark, folder)
    return mining.mining_concentration(ledger.blocks)


def miner_fee_income(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fees offered to each miner per month."""
    ledger = Ledger(spark, folder)
    return mining.miner_fee_income(ledger.transactions, ledger.blocks)


def miner_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each miner's monthly payout total and payee count."""
    ledger = Ledger(spark, folder)
    return mining.miner_payouts(ledger.transfers, ledger.blocks)


def block_production_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return block size, difficulty, utilization and interval per month."""
    ledger = Ledger(spark, folder)
    return mining.block_production_trends(ledger.blocks)


def contract_ranking_with_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all contracts by value received, flagging those dropped by naive comma splitting."""
    ledger = Ledger(spark, folder)
    return rankings.contract_ranking_with_recovered(
        ledger.transactions, ledger.catalog, ledger.contracts
    )


def monthly_top_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten contracts by value received."""
    ledger = Ledger(spark, folder)
    return rankings.monthly_top_contracts(ledger.transactions, ledger.contracts)


def contract_method_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate calls, senders and gas per contract and function."""
    ledger = Ledger(spark, folder)
    return contracts.contract_method_usage(ledger.transactions, ledger.catalog)


def token_transfer_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token transfers from call data."""
    ledger = Ledger(spark, folder)
    return contracts.token_transfers(ledger.transactions)


def token_holder_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return inflows and outflows per holder and token."""
    ledger = Ledger(spark, folder)
    return contracts.token_holder_flows(ledger.transactions)


def contract_clone_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group contracts with identical bytecode and aggregate their activity."""
    ledger = Ledger(spark, folder)
    return contracts.contract_clone_groups(ledger.transactions, ledger.catalog)


def contract_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contract's creation, first call and last call times."""
    ledger = Ledger(spark, folder)
    return contracts.contract_lifecycle(
        ledger.transactions, ledger.catalog, ledger.blocks
    )


def contract_co_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of contracts used by the same senders."""
    ledger = Ledger(spark, folder)
    return contracts.contract_co_usage(ledger.transactions, ledger.catalog)


def similar_contract_interfaces(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of interfaces with nearly identical function sets."""
    ledger = Ledger(spark, folder)
    return contracts.similar_contract_interfaces(ledger.catalog)
