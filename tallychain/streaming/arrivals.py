"""Late-data and deduplication helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallychain.functions.dates import MICROS_PER_SECOND, SECONDS_PER_WEEK, epoch_micros
from tallychain.operators.ranking import first_per_key
from tallychain.storage.keyed import KeyedTable

ARRIVAL_ORDER = ("loaded_at", "line_id")
MAX_DELAY_SECONDS = SECONDS_PER_WEEK


def is_too_late() -> Column:
    """Return a predicate for transactions ingested more than seven days after their event time.

    Unlike a watermark, this depends only on the record itself, not on the rest of its batch.
    """
    deadline_micros = (col("block_timestamp") + MAX_DELAY_SECONDS) * MICROS_PER_SECOND
    return epoch_micros("loaded_at") > deadline_micros


def deduplicate_arrivals(df: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Return the earliest row for each key not yet in ``state_table``, dropping ``loaded_at``.

    Duplicates can arrive arbitrarily late, so seen keys are tracked in a table to avoid unbounded
    ``dropDuplicates`` state. Only the batch is shuffled, to match the table's bucketing.
    """
    deduplicated_df = first_per_key(df, state_table.keys, ARRIVAL_ORDER).drop(
        "loaded_at"
    )
    return deduplicated_df.join(state_table.versions(), state_table.keys, "left_anti")
