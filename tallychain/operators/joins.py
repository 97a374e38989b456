"""Joins that handle skewed join keys.

The fact table is the skewed side, and the lookup table has few rows per key. A lookup within the
session's broadcast threshold is broadcast. Otherwise, hot keys are detected by sampling the facts
and then salted: each gets as many salt buckets as its share of the shuffle partitions, and only
the lookup rows of hot keys are replicated across buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallychain.operators.sizing import (
    fits_broadcast,
    is_small_lookup,
    estimate_partition_count,
)
from tallychain.operators.skew import hot_keys

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)``, distributing each hot key across multiple tasks.

    Sampling requires an extra scan of ``facts``. If it is expensive to compute, materialize it
    first, or pass a materialized table with the same keys as ``sample_from``.
    """
    return SkewedFacts(facts, on, sample_from).join(lookup, how)


def join_small_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`skew_join`, for a manually maintained lookup that does not grow with the facts.

    Up to a fixed size, it is broadcast even above the session threshold, unless broadcasting is off.
    """
    if is_small_lookup(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return skew_join(facts, lookup, on, how)


@contextmanager
def repeated_join(facts: DataFrame, on: Sequence[str]) -> Iterator[SkewedFacts]:
    """Prepare a materialized fact table for joins to many lookups, shuffling it only once."""
    cached_facts = _CachedFacts(facts, on)
    try:
        yield cached_facts
    finally:
        cached_facts.release()


class SkewedFacts:
    """The skewed side of a join."""

    def __init__(
        self, facts: DataFrame, on: Sequence[str], sample_from: DataFrame | None = None
    ) -> None:
        self._facts = facts
        self._on = list(on)
        self._sample_from = facts if sample_from is None else sample_from

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to a lookup table. See :func:`skew_join`."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"a {how!r} join would repeat the copied lookup rows")
        if fits_broadcast(lookup):
            return self._facts.join(broadcast(lookup), self._on, how)
        if self._hot_keys is None:
            return self._arranged(self._facts, self._on).join(lookup, self._on, how)

        hot_keys_df = broadcast(self._hot_keys)
        salt_count = coalesce("_lanes", lit(1))
        # Salt with a row hash rather than a random number, so that task retries are deterministic.
        salted_facts = self._facts.join(hot_keys_df, self._on, "left").select(
            *self._facts.columns,
            pmod(xxhash64(*self._facts.columns), salt_count).alias("_lane"),
        )
        salted_lookup = lookup.join(hot_keys_df, self._on, "left").select(
            *lookup.columns, explode(sequence(lit(0), salt_count - 1)).alias("_lane")
        )
        join_keys = [*self._on, "_lane"]
        return (
            self._arranged(salted_facts, join_keys)
            .join(salted_lookup, join_keys, how)
            .drop("_lane")
        )

    def _arranged(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        """Prepare the facts for a shuffle join. The default implementation is a no-op."""
        return facts

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        return hot_keys(self._sample_from, self._on)


class _CachedFacts(SkewedFacts):
    """A fact table that is partitioned and sorted on its first shuffle join and cached until released."""

    _cached: DataFrame | None = None

    def _arranged(self, facts: DataFrame, on: Sequence[str]) -> DataFrame:
        if self._cached is None:
            # Caching preserves partitioning, and lost blocks are recomputed from the materialized facts.
            partitioned = facts.repartition(estimate_partition_count(self._facts), *on)
            self._cached = partitioned.sortWithinPartitions(*on).persist()
        return self._cached

    def release(self) -> None:
        if self._cached is not None:
            self._cached.unpersist()
