"""Typed, staged and merged tables, and data quality checks on their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.jobs import extracts, merges, scam_takings, staging
from tallychain.plans import chain, quality
from tallychain.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS
from tallychain.sources.ledger import Ledger
from tallychain.sources.replay import split_into_batches
from tallychain.storage.scratch import new_scratch_folder

_LAYOUTS = {
    "transaction_lines": TRANSACTIONS,
    "block_lines": BLOCKS,
    "contract_lines": CONTRACTS,
    "scam_lines": SCAMS,
}


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid transaction lines with the typed columns used by the standard reports."""
    ledger = Ledger(spark, folder)
    columns = ("to_address", "value", "gas", "gas_price", "block_timestamp", "month")
    return ledger.transactions.select("line_id", *columns)


def valid_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the miner and size of every valid block line."""
    ledger = Ledger(spark, folder)
    return ledger.blocks.select("line_id", "miner", "size")


def valid_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the address of every valid contract line."""
    ledger = Ledger(spark, folder)
    return ledger.contracts.select("line_id", "address")


def valid_scams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, category and address of every valid scam line."""
    ledger = Ledger(spark, folder)
    return ledger.scams.select("line_id", "scam_id", "category", "address")


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the transactions, partitioned by month, and read the table back."""
    ledger = Ledger(spark, folder)
    staged = staging.stage_transactions(
        ledger.table("transaction_lines"), _new_output_path(spark)
    )
    return staged.rows().drop("loaded_at")


def stage_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the blocks and read the table back."""
    ledger = Ledger(spark, folder)
    staged = staging.stage_blocks(ledger.table("block_lines"), _new_output_path(spark))
    return staged.rows().drop("loaded_at", "month")


def stage_contract_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the contract catalog using quote-aware parsing and read it back."""
    ledger = Ledger(spark, folder)
    staged = staging.stage_contract_catalog(
        ledger.table("contract_lines"), _new_output_path(spark)
    )
    return staged.rows().drop("code_hash")


def stage_scam_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the scam list and read the table back."""
    ledger = Ledger(spark, folder)
    return staging.stage_scam_reports(
        ledger.table("scam_lines"), _new_output_path(spark)
    ).rows()


def transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert transaction batches into a table with one current row per hash."""
    ledger = Ledger(spark, folder)
    batches = split_into_batches(ledger.table("transaction_lines"), "loaded_at")
    return merges.upsert_transactions(spark, batches, _new_output_path(spark)).select(
        "hash",
        "line_id",
        "loaded_at",
        "first_loaded_at",
        "block_hash",
        "block_timestamp",
        "from_address",
        "to_address",
        "value",
    )


def monthly_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored monthly totals with each transaction batch."""
    ledger = Ledger(spark, folder)
    batches = split_into_batches(ledger.table("transaction_lines"), "loaded_at")
    return merges.refresh_monthly_totals(spark, batches, _new_output_path(spark))


def scam_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge batches of tracker records into a table with one current row per scam."""
    ledger = Ledger(spark, folder)
    batches = split_into_batches(ledger.table("scam_feed"), "fetch_id")
    return merges.merge_scam_registry(spark, batches, _new_output_path(spark))


def scam_takings_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each scam's monthly revenue as payments and listed addresses change."""
    ledger = Ledger(spark, folder)
    tx_batches = split_into_batches(ledger.table("transaction_lines"), "loaded_at")
    fetches = split_into_batches(ledger.table("scam_feed"), "fetch_id")
    return scam_takings.refresh_scam_takings(
        spark, tx_batches, fetches, _new_output_path(spark)
    )


def scam_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save each scam's status history as validity intervals."""
    ledger = Ledger(spark, folder)
    return extracts.save_status_history(ledger.fetches, _new_output_path(spark))


def line_validation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report accepted and rejected lines for each export, by reason."""
    ledger = Ledger(spark, folder)
    sources = {name: (ledger.table(name), layout) for name, layout in _LAYOUTS.items()}
    return quality.line_validation_audit(sources)


def export_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each export field for empty values, distinct values and size."""
    ledger = Ledger(spark, folder)
    sources = {name: (ledger.table(name), layout) for name, layout in _LAYOUTS.items()}
    return quality.export_field_profile(sources)


def strict_measure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find unparseable measures that would fail a run in strict mode."""
    ledger = Ledger(spark, folder)
    return quality.find_invalid_measures(ledger.table("transaction_lines"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the ingestion delay of each month's lines."""
    ledger = Ledger(spark, folder)
    return quality.late_arrival_profile(ledger.transactions)


def monthly_repeat_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate and corrected lines inflate the monthly reports."""
    ledger = Ledger(spark, folder)
    return quality.monthly_repeat_inflation(ledger.transactions)


def sender_nonce_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders with gaps or duplicates in their nonce sequence."""
    ledger = Ledger(spark, folder)
    return quality.sender_nonce_audit(ledger.transactions)


def block_transaction_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks whose declared transaction count does not match the export."""
    ledger = Ledger(spark, folder)
    return quality.block_transaction_reconciliation(ledger.transactions, ledger.blocks)


def chain_continuity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps, forks and broken parent links in the block export."""
    ledger = Ledger(spark, folder)
    return chain.chain_continuity_audit(ledger.blocks)


def main_chain_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the blocks on the longest chain."""
    ledger = Ledger(spark, folder)
    return chain.main_chain_selection(ledger.blocks)


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "table").uri
