"""Model queries. Those that train a model also log its evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallychain.models import anomalies, call_gas, change_points, gas_forecast, segments
from tallychain.models.scam_classifiers import predict_scam_categories, score_scam_risk
from tallychain.sources.ledger import Ledger


def scam_address_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score held-out recipients for scam risk based on their incoming payments."""
    ledger = Ledger(spark, folder)
    return score_scam_risk(ledger.transfers, ledger.scams).rows


def scam_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of held-out scam addresses."""
    ledger = Ledger(spark, folder)
    return predict_scam_categories(ledger.transfers, ledger.scams).rows


def gas_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each block's typical gas price from earlier blocks."""
    ledger = Ledger(spark, folder)
    return gas_forecast.forecast_gas_price(ledger.transactions).rows


def contract_call_gas_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate gas for held-out contract calls."""
    ledger = Ledger(spark, folder)
    return call_gas.estimate_call_gas(ledger.transactions, ledger.catalog).rows


def address_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster addresses by behaviour."""
    ledger = Ledger(spark, folder)
    return segments.segment_addresses(ledger.transfers).rows


def transaction_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to its sender, recipient and day."""
    ledger = Ledger(spark, folder)
    return anomalies.transaction_anomaly_scores(ledger.transactions)


def activity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect change points in daily gas price, volume and scam revenue."""
    ledger = Ledger(spark, folder)
    return change_points.detect_activity_change_points(
        ledger.transactions, ledger.scams
    )
