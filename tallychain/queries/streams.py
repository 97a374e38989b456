"""The streaming jobs, replayed over the archive. Each returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.sources.ledger import Ledger
from tallychain.storage.scratch import new_scratch_folder
from tallychain.streaming.activity import MonthlyActivity, TopContracts
from tallychain.streaming.block_match import BlockTransactionMatch
from tallychain.streaming.gas_windows import GasPriceWindows
from tallychain.streaming.ingest import TransactionIngest
from tallychain.streaming.scam_alerts import ScamAlerts, TakingsThresholds
from tallychain.streaming.sessions import SenderSessions


def stream_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transaction count, mean value and mean gas price per month."""
    ledger = Ledger(spark, folder)
    job = MonthlyActivity(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"))


def stream_transaction_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction lines and deduplicate by hash, keeping the first to arrive."""
    ledger = Ledger(spark, folder)
    job = TransactionIngest(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"))


def stream_top_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Track the top ten contracts by value received, streaming both payments and listings."""
    ledger = Ledger(spark, folder)
    job = TopContracts(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"), ledger.table("contract_lines"))


def stream_scam_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each payment to a reported scam."""
    ledger = Ledger(spark, folder)
    job = ScamAlerts(spark, _folder(spark), ledger.scams)
    return job.replay(ledger.table("transaction_lines"))


def stream_scam_takings_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert when a scam's cumulative revenue first reaches 1, 10 and 100 coins."""
    ledger = Ledger(spark, folder)
    job = TakingsThresholds(spark, _folder(spark), ledger.scams)
    return job.replay(ledger.table("transaction_lines"))


def stream_gas_price_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gas prices over a one-hour window that slides every 15 minutes."""
    ledger = Ledger(spark, folder)
    job = GasPriceWindows(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"))


def stream_block_transaction_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to its block and miner."""
    ledger = Ledger(spark, folder)
    job = BlockTransactionMatch(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"), ledger.table("block_lines"))


def stream_sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize transactions by sender."""
    ledger = Ledger(spark, folder)
    job = SenderSessions(spark, _folder(spark))
    return job.replay(ledger.table("transaction_lines"))


def _folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "stream").uri
