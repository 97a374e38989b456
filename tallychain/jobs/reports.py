"""Generate the eight standard reports from raw text exports and write them to a run folder."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallychain.functions.amounts import as_double, coalesce_zero
from tallychain.jobs.parallel import run_in_parallel
from tallychain.plans import activity, gas, mining, rankings, scam_value
from tallychain.plans.quality import validate_measures, find_invalid_measures
from tallychain.plans.totals import MEASURES, filter_by_recipients, aggregate_totals
from tallychain.sources import lines
from tallychain.sources.numbered import scan_numbered_lines
from tallychain.storage.runs import RunFolder
from tallychain.storage.scratch import materialize, scratch_scope

_PARSERS = {
    "transactions": lines.parse_transactions,
    "blocks": lines.parse_blocks,
    "contracts": lines.parse_contracts,
    "scams": lines.parse_scams,
}


@dataclass(frozen=True)
class Exports:
    """Paths to the text exports (files, directories or globs). Unused exports may be omitted."""

    transactions: str | None = None
    blocks: str | None = None
    contracts: str | None = None
    scams: str | None = None

    def path(self, name: str) -> str:
        path = getattr(self, name)
        if path is None:
            raise ValueError(f"the chosen reports need the {name} export")
        return path

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an export and parse its valid lines into typed rows."""
        return _PARSERS[name](lines.scan_lines(spark, self.path(name)))


@dataclass(frozen=True)
class ReportSpec:
    """A report's build function, input exports, main measure and required transaction columns."""

    build: Callable[..., DataFrame]
    exports: tuple[str, ...]
    measure: str
    transaction_columns: tuple[str, ...] = ()


REPORTS = {
    "monthly_count": ReportSpec(
        activity.monthly_transaction_count, ("transactions",), "tx_count", ("month",)
    ),
    "monthly_mean": ReportSpec(
        activity.monthly_average_value,
        ("transactions",),
        "avg_value",
        ("month", "value"),
    ),
    "top_contracts": ReportSpec(
        rankings.top_contracts_by_value,
        ("transactions", "contracts"),
        "total_value",
        ("to_address", "value"),
    ),
    "top_miners": ReportSpec(mining.top_miners_by_size, ("blocks",), "total_size"),
    "gas_price": ReportSpec(
        gas.monthly_gas_price,
        ("transactions",),
        "total_gas_price",
        ("month", "gas_price"),
    ),
    "contract_gas": ReportSpec(
        gas.monthly_contract_gas,
        ("transactions", "contracts"),
        "total_gas",
        ("to_address", "month", "gas"),
    ),
    "scam_month_category": ReportSpec(
        scam_value.scam_value_by_month_category,
        ("transactions", "scams"),
        "value_scaled",
        ("to_address", "month", "value"),
    ),
    "scam": ReportSpec(
        scam_value.scam_takings,
        ("transactions", "scams"),
        "value_scaled",
        ("to_address", "value"),
    ),
}


def run_reports(
    spark: SparkSession,
    exports: Exports,
    output: str,
    run_id: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
    file_format: str = "parquet",
    strict: bool = False,
) -> DataFrame:
    """Generate the named reports under ``<output>/<run_id>`` and summarise the saved output.

    Returns each ``report`` with its ``row_count`` and the ``measure_total`` of its main measure.
    """
    saved_reports = generate_reports(
        RunFolder(spark, output, run_id), exports, reports, file_format, strict
    )
    summaries = (
        report_df.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            coalesce_zero(F.sum(as_double(REPORTS[name].measure))).alias(
                "measure_total"
            ),
        )
        for name, report_df in saved_reports.items()
    )
    return reduce(DataFrame.union, summaries)


def generate_reports(
    run: RunFolder,
    exports: Exports,
    names: Sequence[str],
    file_format: str = "parquet",
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Write any requested reports missing from the run, then read back all requested reports.

    Invalid lines are dropped and unparseable measures are skipped. With ``strict``, an unparseable
    measure fails the run before anything is written.
    """
    if not names or not set(names) <= set(REPORTS):
        raise ValueError(f"choose reports from {', '.join(REPORTS)}, not {list(names)}")
    pending = {
        name: REPORTS[name] for name in names if not run.is_finished(name, file_format)
    }
    usage_counts = Counter(
        export for spec in pending.values() for export in spec.exports
    )
    inputs = {export: exports.read(run.spark, export) for export in usage_counts}

    def write_report(name: str) -> None:
        spec = REPORTS[name]
        run.write(
            spec.build(*(inputs[export] for export in spec.exports)), name, file_format
        )

    with scratch_scope(run.spark):
        if "transactions" in inputs:
            if strict:
                _validate_measures(run.spark, exports.path("transactions"))
            inputs["transactions"] = _preaggregate_transactions(
                inputs, list(pending.values())
            )
        if usage_counts["contracts"] > 1:
            inputs["contracts"] = materialize(inputs["contracts"])
        run_in_parallel(run.spark, write_report, pending)
    return {name: run.read(name, file_format) for name in names}


def _validate_measures(spark: SparkSession, path: str) -> None:
    """Validate measures. Numbering lines copies the export, so only do it to report an error."""
    if not find_invalid_measures(lines.scan_lines(spark, path)).isEmpty():
        validate_measures(scan_numbered_lines(spark, path))


def _preaggregate_transactions(
    inputs: dict[str, DataFrame], reports: Sequence[ReportSpec]
) -> DataFrame:
    """Pre-aggregate transactions in one pass to the coarsest grain that supports all reports."""
    transactions = inputs["transactions"]
    transaction_specs = [spec for spec in reports if "transactions" in spec.exports]
    if len(transaction_specs) == 1:
        return transactions
    if all("scams" in spec.exports for spec in transaction_specs):
        transactions = filter_by_recipients(transactions, inputs["scams"])
    columns = sorted(
        {name for spec in transaction_specs for name in spec.transaction_columns}
    )
    group_keys = [name for name in columns if name not in MEASURES]
    return materialize(aggregate_totals(transactions.select(*columns), *group_keys))
