"""Proportional taint propagation: the "haircut" rule (Möser, Böhme and Breuker 2014).

Payments are applied sequentially. Each has the same tainted fraction as the sender's balance at
that time. Any amount in excess of the balance is untainted, and payments from a source are fully
tainted.

The rule is linear, so each hop propagates only the previous hop's delta, and only to recipients
with later outgoing payments. Taint always flows to later payments and therefore cannot cycle.
Propagation converges when no payment's tainted fraction increases by more than rounding error.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, least, lit, log, struct, when

from tallychain.functions.amounts import as_double, coalesce_zero, safe_divide
from tallychain.graph.numbering import add_reverse_edges
from tallychain.operators.balances import balance_passes
from tallychain.operators.joins import skew_join
from tallychain.operators.scans import (
    Scanner,
    group_size,
    overall,
    row_number,
    preceding,
    running,
    add_running_aggregates_in_passes,
    add_running_aggregates_by_group_size,
)
from tallychain.operators.sizing import estimate_partition_count, get_shuffle_partitions
from tallychain.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Fractions are computed via logarithms of up to _ERA_SPAN, leaving about 12 digits of precision.
_TOLERANCE = 1e-12
_ERA_SPAN = 200.0
# Minimum segment size when splitting a vertex's history by size. Any task can sort this many legs.
_LEAST_STRETCH = 250_000
# Number of hops per query plan, with no materialization between them.
_HOPS_PER_PLAN = 5
# Below this ratio of entries to payments, a hop first filters to the affected payments.
_SPARSE_THRESHOLD = 0.01
# Aggregate the partial totals of this many plans at a time to keep the final plan small.
_TOTALS_PER_AGGREGATION = 24
_SEGMENT_KEYS = ["src", "stretch"]
_LEG_COLUMNS = [*_SEGMENT_KEYS, "turn", "scale"]

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def propagate_taint(payments: DataFrame, sources: DataFrame) -> DataFrame:
    """Return total and tainted ``received`` and ``balance`` amounts for each ``vertex``.

    ``payments`` must be materialized. Each edge needs a positive ``value``, a unique ``payment``
    number and a ``step`` sort key of any type.
    """
    sides = add_reverse_edges(payments).select(
        col("src").alias("vertex"),
        "payment",
        "step",
        "value",
        (~col("forward")).alias("incoming"),
    )
    legs = materialize(
        add_running_aggregates_in_passes(
            sides, ["vertex"], ["step"], _with_dilution_scale
        )
    )
    final_states = legs.filter(col("last").isNotNull()).select(
        "src", "last.vertex", "last"
    )
    source_ids = materialize(
        final_states.join(sources, "vertex", "left_semi").select("src")
    )
    era_totals = _propagate_until_converged(
        materialize(_build_taint_edges(legs, source_ids))
    )

    era_gap = col("last.era") - col("era")
    decay = when(era_gap <= 1, exp(-col("last.level") - era_gap * _ERA_SPAN))
    taint = (
        skew_join(era_totals, final_states, ["src"])
        .groupBy("src")
        .agg(
            F.sum("tainted").alias("tainted"),
            F.sum(col("entered") * decay).alias("share"),
        )
    )
    is_source = col("is_source").isNotNull()
    tainted_fraction = when(is_source, 1.0).otherwise(
        least(coalesce_zero("share"), lit(1.0))
    )
    return (
        final_states.join(taint, "src", "left")
        .join(source_ids.withColumn("is_source", lit(True)), "src", "left")
        .select(
            "vertex",
            is_source.alias("is_source"),
            "last.received",
            coalesce_zero("tainted").alias("tainted_received"),
            col("last.after").alias("balance"),
            (col("last.after") * tainted_fraction).alias("tainted_balance"),
        )
    )


def _with_dilution_scale(sides: DataFrame, scanned: Scanner) -> DataFrame:
    """Add a ``scale`` to both legs of each payment so the haircut rule becomes a running sum.

    Each receipt dilutes the prior balance, and ``dilution`` is the cumulative log of those factors.
    Earlier taint decays by exp(dilution at receipt - current dilution). A payment's tainted
    fraction is therefore its scale times the sum of fraction * scale over earlier receipts.
    Dilution is stored as a ``level`` within a fixed-width ``era`` so the exponentials fit in a
    double. Taint is dropped after the following era, and a zero balance skips an era.

    ``src`` is the vertex id and ``turn`` the leg's row number. Only the final leg has ``last`` set.
    """
    is_incoming = col("incoming")
    level = col("dilution") % _ERA_SPAN
    outgoing_flag = (~is_incoming).cast("long")
    with_dilution = scanned(
        balance_passes(sides, scanned),
        dilution=running(
            F.sum, coalesce_zero(when(is_incoming, log(safe_divide("after", "before"))))
        ),
        fresh_starts=running(F.sum, (col("before") == 0).cast("long")),
        src=overall(F.min, 2 * col("payment") + outgoing_flag),
        turn=row_number(),
        turns=group_size(),
        paid=running(F.sum, outgoing_flag),
        all_paid=overall(F.sum, outgoing_flag),
    )
    era = 2 * col("fresh_starts") + F.round((col("dilution") - level) / _ERA_SPAN)
    era = era.cast("long").alias("era")
    funded_fraction = least(safe_divide("before", "value"), lit(1.0))
    scale = when(is_incoming, safe_divide("value", "after") * exp(level))
    amounts = (as_double(name).alias(name) for name in ("received", "after"))
    final_state = struct("vertex", era, level.alias("level"), *amounts)
    return with_dilution.select(
        "src",
        "turn",
        "payment",
        "incoming",
        era,
        scale.otherwise(funded_fraction * exp(-level)).alias("scale"),
        when(is_incoming, as_double("value")).alias("value"),
        (col("paid") < col("all_paid")).alias("passes_on"),
        when(col("turn") == col("turns"), final_state).alias("last"),
    )


def _build_taint_edges(legs: DataFrame, source_ids: DataFrame) -> DataFrame:
    """Join the sender and recipient (``to_*``) legs of each payment that can carry taint.

    A vertex's legs are split into segments (``stretch``), each within one era and small enough for
    one task. A carry-over edge with a null ``value`` passes a segment's taint to the next segment.
    """
    segment_size = max(_LEAST_STRETCH, legs.count() // get_shuffle_partitions(legs))
    legs = legs.withColumn("stretch", col("era") + floor(col("turn") / segment_size))
    sent = legs.filter(~col("incoming")).select("payment", *_LEG_COLUMNS)
    sent = skew_join(sent, source_ids.withColumn("gain", lit(1.0)), ["src"], "left")
    recipient_columns = (
        col(name).alias(f"to_{name}") for name in (*_LEG_COLUMNS, "era")
    )
    receipts = legs.filter("incoming").select(
        "payment", *recipient_columns, "value", "passes_on"
    )
    payment_edges = sent.filter(col("gain").isNotNull() | (col("scale") > 0)).join(
        receipts, "payment"
    )

    segments = materialize(legs.select(*_SEGMENT_KEYS, "era").distinct())
    previous = preceding(F.max, struct("stretch", "era"))
    era_gap = col("era") - col("previous.era")
    carryover_edges = (
        add_running_aggregates_by_group_size(
            segments, ["src"], ["stretch"], previous=previous
        )
        .filter(era_gap <= 1)
        .select(
            "src",
            "previous.stretch",
            lit(2**63 - 1).alias("turn"),
            exp(-era_gap * _ERA_SPAN).alias("scale"),
            col("src").alias("to_src"),
            col("stretch").alias("to_stretch"),
            lit(0).alias("to_turn"),
            lit(1.0).alias("to_scale"),
            lit(True).alias("passes_on"),
        )
    )
    return _union_by_name(payment_edges.drop("payment"), carryover_edges)


def _propagate_until_converged(edges: DataFrame) -> DataFrame:
    """Return the ``tainted`` value received and scaled taint (``entered``) per ``src`` and ``era``.

    Edges from sources already have a ``gain``. All other edges are repartitioned once and cached,
    so each hop shuffles only the incoming entries.
    """
    seed_edges = edges.filter(col("gain").isNotNull())
    num_partitions = estimate_partition_count(edges)
    non_seed_edges = edges.filter(col("gain").isNull()).drop("gain")
    cached_edges = non_seed_edges.repartition(num_partitions, *_SEGMENT_KEYS).persist()
    entries = _gains_to_entries(seed_edges)
    totals = [_gains_to_totals(seed_edges)]
    sparse_limit = _SPARSE_THRESHOLD * edges.count()
    hops = 0
    try:
        while entry_count := entries.count():
            active_edges, hop_entries = cached_edges, []
            if entry_count < sparse_limit:
                active_edges = cached_edges.join(entries, _SEGMENT_KEYS, "left_semi")
            for _ in range(1 if entry_count < sparse_limit else _HOPS_PER_PLAN):
                hop_entries.append(entries.repartition(num_partitions, *_SEGMENT_KEYS))
                entries = _gains_to_entries(
                    _compute_taint_gains(
                        active_edges.filter("passes_on"), hop_entries[-1:]
                    )
                )
            # Materialize entries and totals together so the totals reuse the hops' shuffles.
            combined = materialize(
                _union_by_name(
                    entries,
                    _gains_to_totals(_compute_taint_gains(active_edges, hop_entries)),
                )
            )
            entries = combined.filter(col("era").isNull()).select(*entries.columns)
            totals.append(
                combined.filter(col("era").isNotNull()).select(*totals[0].columns)
            )
            hops += len(hop_entries)
            if len(totals) == _TOTALS_PER_AGGREGATION:
                totals = [materialize(_sum_totals(reduce(DataFrame.union, totals)))]
    finally:
        cached_edges.unpersist()
    logger.info("taint settled within %d hops", hops)
    return materialize(_sum_totals(reduce(DataFrame.union, totals)))


def _compute_taint_gains(edges: DataFrame, hop_entries: list[DataFrame]) -> DataFrame:
    """Return the edges whose tainted fraction is increased by the entries, with that ``gain``."""
    hop_columns = [f"hop_{hop}" for hop in range(len(hop_entries))]
    renamed_entries = (
        entries.withColumnRenamed("entered", name)
        for entries, name in zip(hop_entries, hop_columns, strict=True)
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("turn")
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gain = sum(
        when(col(name) > _TOLERANCE, col(name)).otherwise(0.0) for name in hop_columns
    )
    return (
        reduce(_union_by_name, renamed_entries, edges)
        .withColumns(
            {
                name: F.sum(name).over(running_window) * col("scale")
                for name in hop_columns
            }
        )
        .withColumn("gain", gain)
        .filter(col("gain") > 0)
    )


def _gains_to_entries(gains: DataFrame) -> DataFrame:
    """Convert gains to running-sum entries for recipients with later outgoing payments."""
    recipient_keys = (
        col(f"to_{name}").alias(name) for name in (*_SEGMENT_KEYS, "turn")
    )
    scaled_gain = (col("gain") * col("to_scale")).alias("entered")
    return gains.filter("passes_on").select(*recipient_keys, scaled_gain)


def _gains_to_totals(gains: DataFrame) -> DataFrame:
    """Aggregate gains by recipient and era, excluding carry-over edges."""
    gain = col("gain")
    contributions = gains.filter(col("value").isNotNull()).select(
        "to_src", "to_era", gain * col("value"), gain * col("to_scale")
    )
    return _sum_totals(contributions.toDF("src", "era", "tainted", "entered"))


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("tainted", "entered"))
    return totals.groupBy("src", "era").agg(*sums)
