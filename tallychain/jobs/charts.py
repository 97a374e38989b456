"""Five topic-specific jobs that write reports, plus a small JSON array per report for charts.

Each job takes the export paths, an output directory and a run id, and returns the saved data. Row
limits apply only to the single-file JSON arrays, not to the full reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tallychain.functions.amounts import coalesce_zero
from tallychain.functions.text import to_json_array, format_report_line
from tallychain.jobs.reports import Exports, generate_reports
from tallychain.plans.rankings import DEFAULT_TOP_K
from tallychain.storage.runs import RunFolder

# Maximum number of elements in the monthly and scam JSON arrays.
MAX_MONTHS = 200
MAX_SCAM_ELEMENTS = 2_000


def run_monthly_activity(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the monthly transaction count and mean value as arrays of ``[month, number]``."""
    run = RunFolder(spark, output, run_id)
    reports = generate_reports(
        run, exports, ["monthly_count", "monthly_mean"], strict=strict
    )
    for name, measure in (("monthly_count", "tx_count"), ("monthly_mean", "avg_value")):
        run.write_json_array(
            reports[name], name, to_json_array("month", measure), ["month"], MAX_MONTHS
        )
    return reports["monthly_count"].join(reports["monthly_mean"], "month", "left")


def run_top_contracts(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the top ten contracts by value as ``[address, [total, "contract"]]`` and text lines."""
    run = RunFolder(spark, output, run_id)
    name = "top_contracts"
    report = generate_reports(run, exports, [name], strict=strict)[name]
    element = to_json_array("address", ("total_value", lit("contract")))
    run.write_json_array(report, name, element, ["rank"], DEFAULT_TOP_K)
    run.write_lines(
        report,
        name,
        format_report_line("address", "total_value"),
        ["rank"],
        DEFAULT_TOP_K,
    )
    return report


def run_top_miners(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the top ten miners by total block size as an array of ``[miner, total]``."""
    run = RunFolder(spark, output, run_id)
    name = "top_miners"
    report = generate_reports(run, exports, [name], strict=strict)[name]
    run.write_json_array(
        report, name, to_json_array("miner", "total_size"), ["rank"], DEFAULT_TOP_K
    )
    return report


def run_gas_trends(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the monthly gas price and contract gas as arrays of ``[month, [sum, count]]``."""
    run = RunFolder(spark, output, run_id)
    reports = generate_reports(
        run, exports, ["gas_price", "contract_gas"], strict=strict
    )
    for name, measure in (
        ("gas_price", "total_gas_price"),
        ("contract_gas", "total_gas"),
    ):
        element = to_json_array("month", (measure, "tx_count"))
        run.write_json_array(reports[name], name, element, ["month"], MAX_MONTHS)
    gas_prices = reports["gas_price"]
    contract_gas = reports["contract_gas"]
    return gas_prices.join(contract_gas, "month", "full").select(
        "month",
        "total_gas_price",
        coalesce_zero(gas_prices["tx_count"]).alias("price_count"),
        "avg_gas_price",
        col("total_gas").alias("total_contract_gas"),
        coalesce_zero(contract_gas["tx_count"]).alias("contract_count"),
        col("avg_gas").alias("avg_contract_gas"),
    )


def run_scam_value(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write scam revenue as ``[month, [category, sum, count]]`` and ``[id, [sum, count]]``."""
    run = RunFolder(spark, output, run_id)
    reports = generate_reports(
        run, exports, ["scam_month_category", "scam"], strict=strict
    )
    by_category = reports["scam_month_category"]
    by_scam = reports["scam"]
    run.write_json_array(
        by_category,
        "scam_month_category",
        to_json_array("month", ("category", "value_scaled", "tx_count")),
        ["month", "category"],
        MAX_SCAM_ELEMENTS,
    )
    run.write_json_array(
        by_scam,
        "scam",
        to_json_array("scam_id", ("value_scaled", "tx_count")),
        [desc("total_value"), "scam_id"],
        MAX_SCAM_ELEMENTS,
    )
    return (
        by_category.withColumn("report", lit("month_category"))
        .unionByName(
            by_scam.withColumn("report", lit("scam")), allowMissingColumns=True
        )
        .select("report", "month", "category", "scam_id", "value_scaled", "tx_count")
    )
