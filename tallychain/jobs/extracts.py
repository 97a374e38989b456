"""Jobs that each write one derived table for downstream tools or later runs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallychain.jobs.parallel import run_in_parallel
from tallychain.plans.estimates import monthly_address_sketches
from tallychain.plans.scam_tracker import scam_status_history
from tallychain.plans.totals import value_by_recipient
from tallychain.storage.runs import FORMATS, RunFolder
from tallychain.storage.scratch import materialize, scratch_scope
from tallychain.storage.table import Table


def export_recipient_totals(
    transactions: DataFrame,
    output: str,
    run_id: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> DataFrame:
    """Write exact totals per recipient in each format and return the union of the saved outputs."""
    run = RunFolder(transactions.sparkSession, output, run_id)
    name = "recipient_totals"
    pending_formats = [
        file_format for file_format in formats if not run.is_finished(name, file_format)
    ]
    if pending_formats:
        with scratch_scope(run.spark):
            totals = materialize(value_by_recipient(transactions))
            run_in_parallel(
                run.spark, partial(run.write, totals, name), pending_formats
            )
    saved_outputs = (
        run.read(name, file_format).select(lit(file_format).alias("format"), "*")
        for file_format in formats
    )
    return reduce(DataFrame.union, saved_outputs)


def save_status_history(fetches: DataFrame, output: str) -> DataFrame:
    """Rebuild and return the scam status history table."""
    table = Table(fetches.sparkSession, output)
    with scratch_scope(table.spark):
        table.replace(scam_status_history(fetches))
    return table.read()


def save_address_sketches(transactions: DataFrame, output: str) -> DataFrame:
    """Rebuild and return the table of monthly sender and recipient sketches."""
    table = Table(transactions.sparkSession, output)
    table.replace(monthly_address_sketches(transactions))
    return table.read()
