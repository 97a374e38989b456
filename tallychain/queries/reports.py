"""The standard reports and the jobs that save them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallychain.jobs import charts, extracts
from tallychain.jobs.parallel import run_in_parallel
from tallychain.jobs.reports import Exports, run_reports
from tallychain.jobs.series import SavedSeries, load_monthly_series
from tallychain.plans import activity, gas, mining, rankings, scam_value, series, totals
from tallychain.sources.ledger import Ledger
from tallychain.sources.replay import (
    restore_export,
    restore_series_files,
    stage_series_batches,
    with_archived_metadata,
)
from tallychain.storage.scratch import (
    materialize_result,
    new_scratch_folder,
    scratch_scope,
)

_ARCHIVE_TABLE_NAMES = {
    "transactions": "transaction_lines",
    "blocks": "block_lines",
    "contracts": "contract_lines",
    "scams": "scam_lines",
}
_MAX_CONCURRENT_BATCHES = 3


def monthly_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per month."""
    ledger = Ledger(spark, folder)
    return activity.monthly_transaction_count(ledger.transactions)


def monthly_average_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean transaction value per month."""
    ledger = Ledger(spark, folder)
    return activity.monthly_average_value(ledger.transactions)


def top_contracts_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten contract listings by value received."""
    ledger = Ledger(spark, folder)
    return rankings.top_contracts_by_value(ledger.transactions, ledger.contracts)


def top_miners_by_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten miners by total block size."""
    ledger = Ledger(spark, folder)
    return mining.top_miners_by_size(ledger.blocks)


def monthly_gas_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and mean gas price per month."""
    ledger = Ledger(spark, folder)
    return gas.monthly_gas_price(ledger.transactions)


def monthly_contract_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and mean gas of transactions to contracts per month."""
    ledger = Ledger(spark, folder)
    return gas.monthly_contract_gas(ledger.transactions, ledger.contracts)


def scam_value_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value sent to scams per month and category."""
    ledger = Ledger(spark, folder)
    return scam_value.scam_value_by_month_category(ledger.transactions, ledger.scams)


def scam_value_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value sent to each scam."""
    ledger = Ledger(spark, folder)
    return scam_value.scam_value_by_id(ledger.transactions, ledger.scams)


def monthly_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archived transaction count series, each sorted by month."""
    ledger = Ledger(spark, folder)
    return series.monthly_count_series(ledger.table("report_files"))


def monthly_average_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return all archived mean value series, each sorted by month."""
    ledger = Ledger(spark, folder)
    return series.monthly_average_series(ledger.table("report_files"))


def value_by_recipient(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact value received per address."""
    ledger = Ledger(spark, folder)
    return totals.value_by_recipient(ledger.transactions)


def gas_by_recipient_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total gas per recipient and month."""
    ledger = Ledger(spark, folder)
    return totals.gas_by_recipient_month(ledger.transactions)


def contract_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact value received per listed contract."""
    ledger = Ledger(spark, folder)
    return rankings.contract_totals(ledger.transactions, ledger.contracts)


def size_by_miner(spark: SparkSession, folder: str) -> DataFrame:
    """Return each miner's total block size and block count."""
    ledger = Ledger(spark, folder)
    return mining.size_by_miner(ledger.blocks)


def monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the monthly count and mean value from the text export."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(charts.run_monthly_activity, ledger, "transactions")


def top_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the top ten contracts by value received, computed from the text exports."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(
        charts.run_top_contracts, ledger, "transactions", "contracts"
    )


def top_miners_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the top ten miners by total block size, computed from the text export."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(charts.run_top_miners, ledger, "blocks")


def gas_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the monthly gas price and contract gas from the text exports."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(charts.run_gas_trends, ledger, "transactions", "contracts")


def scam_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save the value sent to scams, by month and category and by scam, from the text exports."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(charts.run_scam_value, ledger, "transactions", "scams")


def monthly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the archived count and mean files as typed series, numbered by month."""
    return _restore_series(Ledger(spark, folder)).whole()


def monthly_series_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each series: the first five points in saved order and the first fifty by month."""
    return _restore_series(Ledger(spark, folder)).previews()


def saved_series_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months added, dropped or revised in each saved series."""
    return _restore_series(Ledger(spark, folder)).revisions()


def all_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save all eight reports from the four text exports, then read back and summarise them."""
    ledger = Ledger(spark, folder)
    return _run_on_exports(run_reports, ledger, *_ARCHIVE_TABLE_NAMES)


def recipient_totals_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save every recipient's total as JSON, CSV and Parquet and read the copies back."""
    ledger = Ledger(spark, folder)
    return extracts.export_recipient_totals(
        ledger.transactions, _new_output_path(spark)
    )


def monthly_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Save the monthly count and mean arrays, then load their files back as typed series."""

    def save_and_reload(
        spark: SparkSession, exports: Exports, output_path: str
    ) -> DataFrame:
        charts.run_monthly_activity(spark, exports, output_path, run_id="archive")
        return load_monthly_series(spark, output_path).whole().drop("file_id", "run_id")

    ledger = Ledger(spark, folder)
    return _run_on_exports(save_and_reload, ledger, "transactions")


def _run_on_exports(
    job: Callable[[SparkSession, Exports, str], DataFrame], ledger: Ledger, *names: str
) -> DataFrame:
    """Temporarily restore the named text exports from the archive and run a job on them."""
    spark = ledger.spark
    output_path = _new_output_path(ledger.spark)

    def restore(name: str) -> str:
        return restore_export(ledger.table(_ARCHIVE_TABLE_NAMES[name]))

    with scratch_scope(spark):
        return job(
            spark, Exports(**run_in_parallel(spark, restore, names)), output_path
        )


def _restore_series(ledger: Ledger) -> SavedSeries:
    """Restore the archived arrays to files and load them as series.

    Each batch's files are deleted once read. Several batches run concurrently to keep the cluster
    busy while one batch's files are being listed or deleted.
    """
    spark = ledger.spark

    def reload_batch(batch: DataFrame) -> DataFrame:
        loaded = load_monthly_series(spark, restore_series_files(batch))
        return with_archived_metadata(loaded.files, batch)

    def reload_all() -> DataFrame:
        batches = stage_series_batches(ledger.table("report_files"))

        def run_worker(worker_id: int) -> DataFrame:
            shard = batches[worker_id::_MAX_CONCURRENT_BATCHES]
            results = [
                materialize_result(spark, partial(reload_batch, batch))
                for batch in shard
            ]
            return reduce(DataFrame.union, results)

        worker_ids = range(min(len(batches), _MAX_CONCURRENT_BATCHES))
        return reduce(
            DataFrame.union, run_in_parallel(spark, run_worker, worker_ids).values()
        )

    return SavedSeries(materialize_result(spark, reload_all))


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "runs").uri
