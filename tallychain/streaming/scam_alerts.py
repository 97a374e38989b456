"""Alerts on payments to reported scams. Assumes in-order delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.amounts import UNITS_PER_COIN, coalesce_zero
from tallychain.operators.joins import skew_join
from tallychain.operators.scans import running, add_running_aggregates
from tallychain.operators.sizing import is_small_lookup
from tallychain.sources.lines import parse_transactions
from tallychain.sources.views import get_scam_address_pairs
from tallychain.storage.keyed import KeyedTable
from tallychain.streaming.arrivals import ARRIVAL_ORDER, deduplicate_arrivals
from tallychain.streaming.job import StreamJob

THRESHOLD_COINS = (1, 10, 100)

PAYMENT_ALERT_SCHEMA = (
    "hash string, scam_id string, line_id bigint, from_address string, to_address string, "
    "value decimal(38,0), block_timestamp bigint"
)
THRESHOLD_ALERT_SCHEMA = (
    "scam_id string, threshold_coins int, line_id bigint, running_value decimal(38,0)"
)


class ScamAlerts(StreamJob):
    """Emit one alert per transaction hash and recipient scam, using the earliest matching record."""

    def __init__(self, spark: SparkSession, folder: str, scams: DataFrame) -> None:
        super().__init__(spark, folder)
        self._scams = scams
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", ["hash", "scam_id"], schema=PAYMENT_ALERT_SCHEMA
        )

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        payments = (
            _parse_scam_payments(transaction_lines, self._scams)
            .filter(col("hash") != "")
            .select(
                "hash",
                "scam_id",
                "line_id",
                "from_address",
                "to_address",
                "value",
                "block_timestamp",
                "loaded_at",
            )
        )
        return {"alerts": self._each_batch(payments, self._raise_alerts)}

    def _raise_alerts(self, payments: DataFrame, batch_id: str) -> None:
        self.alerts.append(deduplicate_arrivals(payments, self.alerts), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class TakingsThresholds(StreamJob):
    """Emit an alert when a payment first brings a scam's total received to 1, 10 or 100 coins.

    Running totals are stored in the ``takings`` table. Per-key streaming state would route all
    payments for a hot key through one task; here the sort is distributed across many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, scams: DataFrame) -> None:
        super().__init__(spark, folder)
        self._scams = scams
        self.alerts = self._table("alerts", THRESHOLD_ALERT_SCHEMA)
        self.takings = self._table("takings", "scam_id string, taken decimal(38,0)")

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        payments = _parse_scam_payments(transaction_lines, self._scams)
        amounts = payments.select("scam_id", *ARRIVAL_ORDER, "value")
        return {"alerts": self._each_batch(amounts, self._raise_alerts)}

    def _raise_alerts(self, payments: DataFrame, batch_id: str) -> None:
        previous_totals = self.takings.read()
        below_max_threshold_df = skew_join(
            payments, previous_totals, ["scam_id"], "left"
        ).filter(coalesce_zero("taken") < max(THRESHOLD_COINS) * UNITS_PER_COIN)
        total = col("running_value")
        threshold = col("threshold_coins") * UNITS_PER_COIN
        alerts = (
            add_running_aggregates(
                below_max_threshold_df,
                ["scam_id"],
                ARRIVAL_ORDER,
                in_batch=running(F.sum, "value"),
            )
            .withColumn("running_value", coalesce_zero("taken") + col("in_batch"))
            .withColumn("threshold_coins", explode(lit(list(THRESHOLD_COINS))))
            .filter((total >= threshold) & (total - col("value") < threshold))
            .select("scam_id", "threshold_coins", "line_id", "running_value")
        )
        # Write alerts first: if the job stops between writes, the retry sees the previous totals.
        self.alerts.append(alerts, batch_id)
        amounts = previous_totals.union(payments.select("scam_id", "value"))
        updated_totals = amounts.groupBy("scam_id").agg(F.sum("taken").alias("taken"))
        self.takings.replace(updated_totals, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _parse_scam_payments(transaction_lines: DataFrame, scams: DataFrame) -> DataFrame:
    scam_addresses = get_scam_address_pairs(scams).withColumnRenamed(
        "address", "to_address"
    )
    if is_small_lookup(scam_addresses):
        scam_addresses = broadcast(scam_addresses)
    return (
        parse_transactions(transaction_lines)
        .filter(col("value") > 0)
        .join(scam_addresses, "to_address")
    )
