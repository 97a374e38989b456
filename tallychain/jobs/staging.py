"""Stage raw exports as typed tables and quarantine the rejected lines.

Parsing dominates the cost of most analyses. Staging parses once and lets readers prune the columns
and month partitions they do not need. Rerunning a staging job overwrites its previous output.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallychain.functions.dates import utc_month
from tallychain.functions.text import is_canonical_address, url_host
from tallychain.operators.ranking import first_per_key
from tallychain.sources.catalog import CATALOG_COLUMNS, classify_contract_lines
from tallychain.sources.layouts import BLOCKS, SCAMS, TRANSACTIONS
from tallychain.sources.lines import VALID, classify_lines
from tallychain.sources.quarantine import (
    get_valid_records,
    get_rejected_lines,
    nullify_valid_raw_lines,
)
from tallychain.sources.views import latest_first_order
from tallychain.storage.table import Table


@dataclass(frozen=True)
class StagedExport:
    """A staged export.

    A single write saves typed rows and rejected lines to separate ``outcome`` partitions, so the
    export is read once and both always come from the same run.
    """

    table: Table

    def rows(self, **partitions: Collection[str]) -> DataFrame:
        """Return the typed rows. For transactions, ``month={"2018-01"}`` reads only that month."""
        return get_valid_records(self.table.read(outcome={VALID}, **partitions))

    def quarantine(self) -> DataFrame:
        """Return the ``line_id``, raw ``line`` and ``reason`` of every rejected line."""
        return get_rejected_lines(self.table.read())


def stage_transactions(lines: DataFrame, output: str) -> StagedExport:
    """Stage the valid transaction lines without their call data, partitioned by month."""
    typed_df = classify_lines(lines, TRANSACTIONS).drop("input")
    month = when(col("outcome") == VALID, utc_month("block_timestamp"))
    return _write_staged_export(typed_df.withColumn("month", month), output, "month")


def stage_blocks(lines: DataFrame, output: str) -> StagedExport:
    """Stage the valid block lines."""
    typed_df = classify_lines(lines, BLOCKS).withColumn(
        "month", utc_month("block_time")
    )
    return _write_staged_export(typed_df, output)


def stage_contract_catalog(lines: DataFrame, output: str) -> StagedExport:
    """Stage the latest valid line for each contract, using quote-aware parsing."""
    # Give each rejected line a unique key so that only valid lines are deduplicated.
    rejected_key = when(col("outcome") != VALID, col("line_id"))
    classified_df = nullify_valid_raw_lines(classify_contract_lines(lines)).withColumn(
        "own_key", rejected_key
    )
    latest_df = first_per_key(
        classified_df, ["address", "own_key"], latest_first_order()
    )
    return _write_staged_export(
        latest_df.select(*CATALOG_COLUMNS, "line", "outcome"), output
    )


def stage_scam_reports(lines: DataFrame, output: str) -> StagedExport:
    """Stage the valid scam lines, adding the URL host and a flag for canonical addresses."""
    typed_df = classify_lines(lines, SCAMS).select(
        "line_id",
        "scam_id",
        "url",
        url_host("url").alias("host"),
        "category",
        "address",
        "status",
        is_canonical_address("address").alias("address_ok"),
        "line",
        "outcome",
    )
    return _write_staged_export(typed_df, output)


def _write_staged_export(
    classified_df: DataFrame, output: str, *partition_by: str
) -> StagedExport:
    table = Table(classified_df.sparkSession, output, ["outcome", *partition_by])
    table.replace(nullify_valid_raw_lines(classified_df))
    return StagedExport(table)
