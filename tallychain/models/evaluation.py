"""Helpers for train/test splitting and reporting model metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from tallychain.operators.sizing import estimate_partition_count

logger = logging.getLogger(__name__)

HELD_OUT_SUFFIXES = ("0", "1", "2", "3")


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and a ``report`` of its evaluation metrics."""

    rows: DataFrame
    report: dict[str, Any]


def log_model_result(model_name: str, df: DataFrame, **report: Any) -> ModelResult:
    """Log a model's evaluation metrics and return them with its output."""
    logger.info("%s: %s", model_name, report)
    return ModelResult(df, report)


def is_held_out(key: str) -> Column:
    """Flag a deterministic 25% of hex keys, so that every run uses the same test set."""
    return substring(key, -1, 1).isin(*HELD_OUT_SUFFIXES)


def order_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique key, so that seeded training is reproducible."""
    return df.repartition(estimate_partition_count(df), key).sortWithinPartitions(key)
