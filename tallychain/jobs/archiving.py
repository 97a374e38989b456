"""Ingest text exports into the archive, assigning each line an id and a load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallychain.functions.amounts import coalesce_zero
from tallychain.sources.inbox import Inbox
from tallychain.sources.ledger import Ledger
from tallychain.sources.numbered import scan_numbered_lines
from tallychain.storage.scratch import scratch_scope


def archive_export(
    spark: SparkSession,
    export_path: str,
    archive_path: str,
    table_name: str,
    delivery_id: str,
) -> DataFrame:
    """Append a text export to an archive line table as ``delivery_id`` and return its rows.

    Line ids continue from the table's current maximum. If the delivery already exists, it is left
    unchanged.
    """
    inbox = Inbox(spark, Ledger(spark, archive_path).path(table_name))
    if delivery_id not in inbox.deliveries():
        with scratch_scope(spark):
            inbox.deliver(
                scan_numbered_lines(spark, export_path, _last_line_id(inbox) + 1),
                delivery_id,
            )
    return inbox.read(delivery_id)


def _last_line_id(inbox: Inbox) -> int:
    if not inbox.deliveries():
        return 0
    return inbox.read().select(coalesce_zero(F.max("line_id"))).first()[0]
