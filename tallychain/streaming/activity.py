"""Streaming versions of the standard reports, updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from tallychain.functions.amounts import as_double, safe_divide
from tallychain.operators.ranking import first_per_key, top_k
from tallychain.plans.rankings import DEFAULT_TOP_K
from tallychain.plans.totals import aggregate_totals
from tallychain.sources.lines import parse_contracts, parse_transactions
from tallychain.storage.keyed import KeyedTable
from tallychain.streaming.job import StreamJob


class MonthlyActivity(StreamJob):
    """Compute the transaction count, average value and average gas price per month.

    There is no watermark because late records always count. State is one row per month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = self._table(
            "months",
            "month string, tx_count bigint, avg_value double, avg_gas_price double",
        )

    def writers(self, transaction_lines: DataFrame) -> dict[str, DataStreamWriter]:
        monthly_stats = aggregate_totals(
            parse_transactions(transaction_lines), "month"
        ).select(
            "month",
            "tx_count",
            safe_divide("total_value", "value_count").alias("avg_value"),
            safe_divide("total_gas_price", "price_count").alias("avg_gas_price"),
        )
        return {
            "months": self._each_batch(
                monthly_stats, self.months.replace, mode="complete"
            )
        }

    def result(self) -> DataFrame:
        return self.months.read()


class TopContracts(StreamJob):
    """Rank the top ten distinct contracts by total value received so far.

    A contract record may arrive long after its payments, so both streams feed one aggregation with
    a total and a flag per address. A stream-stream join would keep every transaction in state.
    Each micro-batch updates state only for its own addresses. Those that are contracts with
    payments are upserted into the ``contracts`` table, from which the ranking is computed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        # A contract's tx_count increases monotonically, so it identifies the latest version.
        self.contracts = KeyedTable(
            spark,
            f"{folder}/contracts",
            ["address"],
            lambda versions: first_per_key(versions, ["address"], [desc("tx_count")]),
        )
        self.ranking = self._table(
            "ranking", "rank int, address string, total_value double, tx_count bigint"
        )

    def writers(
        self, transaction_lines: DataFrame, contract_lines: DataFrame
    ) -> dict[str, DataStreamWriter]:
        payments = parse_transactions(transaction_lines).select(
            col("to_address").alias("address"), "value", lit(False).alias("listed")
        )
        contracts = parse_contracts(contract_lines).select(
            "address", lit(None), lit(True)
        )
        contract_totals = (
            payments.union(contracts)
            .groupBy("address")
            .agg(
                F.sum("value").alias("total_value"),
                count("value").alias("tx_count"),
                bool_or("listed").alias("listed"),
            )
            .filter(col("listed") & (col("tx_count") > 0))
        )
        return {
            "ranking": self._each_batch(contract_totals, self._publish, mode="update")
        }

    def _publish(self, updates_df: DataFrame, batch_id: str) -> None:
        self.contracts.append(updates_df.drop("listed"), batch_id)
        ranking = top_k(
            self.contracts.read(), "total_value", "address", DEFAULT_TOP_K
        ).select(
            "rank", "address", as_double("total_value").alias("total_value"), "tx_count"
        )
        self.ranking.replace(ranking, batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read()
