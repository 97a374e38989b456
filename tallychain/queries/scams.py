"""Queries on the revenue, victims and fund flows of reported scams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.plans import scam_flows, scam_tracker, scam_value, tracing
from tallychain.sources.ledger import Ledger


def scam_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Join each transaction to every scam report for its recipient."""
    ledger = Ledger(spark, folder)
    return scam_value.scam_payments(ledger.transactions, ledger.scams)


def most_lucrative_scams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten scams by value received."""
    ledger = Ledger(spark, folder)
    return scam_value.most_lucrative_scams(ledger.transactions, ledger.scams)


def scam_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's monthly share, rank and running total."""
    ledger = Ledger(spark, folder)
    return scam_value.scam_category_trends(ledger.transactions, ledger.scams)


def scam_address_spelling_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Report scam payments that exact address matching misses because of case or padding."""
    ledger = Ledger(spark, folder)
    return scam_value.scam_address_spelling_gap(ledger.transactions, ledger.scams)


def scam_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scam's active duration and payer count."""
    ledger = Ledger(spark, folder)
    return scam_flows.scam_lifetimes(ledger.transfers_to(ledger.scams), ledger.scams)


def scam_repeat_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Find senders that paid multiple scam addresses."""
    ledger = Ledger(spark, folder)
    return scam_flows.scam_repeat_victims(
        ledger.transfers_to(ledger.scams), ledger.scams
    )


def scam_cash_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the destinations of each scam's outgoing funds."""
    ledger = Ledger(spark, folder)
    return scam_flows.scam_cash_out(ledger.transfers_from(ledger.scams), ledger.scams)


def scam_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group scams into campaigns by shared addresses and hosts."""
    ledger = Ledger(spark, folder)
    return scam_flows.scam_campaigns(ledger.transfers_to(ledger.scams), ledger.scams)


def scam_payments_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue by scam status at the time of payment."""
    ledger = Ledger(spark, folder)
    payments = ledger.transfers_to(ledger.scams)
    return scam_tracker.scam_payments_by_status(payments, ledger.scams, ledger.fetches)


def scam_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the scam list with the tracker's latest records."""
    ledger = Ledger(spark, folder)
    payments = ledger.transfers_to(
        ledger.scams.select("address").union(ledger.tracked_addresses)
    )
    return scam_tracker.scam_list_reconciliation(payments, ledger.scams, ledger.fetches)


def scam_value_by_nameserver(spark: SparkSession, folder: str) -> DataFrame:
    """Return scam revenue per name server."""
    ledger = Ledger(spark, folder)
    payments = ledger.transfers_to(ledger.tracked_addresses)
    return scam_tracker.scam_value_by_nameserver(payments, ledger.fetches)


def scam_fund_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses that scam funds can reach within five hops."""
    ledger = Ledger(spark, folder)
    return tracing.scam_fund_tracing(ledger.transfers, ledger.scams)


def scam_taint_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each address's funds that originates from scams."""
    ledger = Ledger(spark, folder)
    return tracing.scam_taint_shares(ledger.transfers, ledger.scams)
