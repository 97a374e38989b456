"""Split classified lines into valid records and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallychain.sources.lines import VALID


def nullify_valid_raw_lines(classified_df: DataFrame) -> DataFrame:
    """Set the raw ``line`` to null for valid records to reduce storage size."""
    return classified_df.withColumn("line", when(col("outcome") != VALID, col("line")))


def get_valid_records(classified_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return classified_df.filter(col("outcome") == VALID).drop("line", "outcome")


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the ``line_id``, raw ``line`` and ``reason`` for each rejected line."""
    rejected_df = classified_df.filter(col("outcome") != VALID)
    return rejected_df.select("line_id", "line", col("outcome").alias("reason"))
