"""Running totals, row numbers and forward fills over groups of any size.

A window function sends a whole group to one task. Here the rows are range-partitioned evenly by the
group keys and sort columns, so a large group spans many partitions and small groups share one. A
window then runs within each partition, and its result is combined with the group's aggregates from
other partitions. Those come from a lookup table with at most two rows per partition, since only a
partition's first and last group can cross its boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tallychain.functions import ColumnOrName
from tallychain.operators.joins import skew_join
from tallychain.operators.skew import transform_with_skew_split
from tallychain.storage.scratch import materialize

Aggregate = Callable[[ColumnOrName], Column]
# Takes a DataFrame and named scan aggregates, and adds a column for each aggregate.
Scanner = Callable[..., DataFrame]

# Merge function for two partial results of each supported aggregate. Nulls are ignored.
_COMBINE: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: coalesce(left + right, left, right),
    F.min: least,
    F.max: greatest,
}


@dataclass(frozen=True)
class ScanAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value, from the group's first row to ``last_row``."""

    aggregate: Aggregate
    value: ColumnOrName
    last_row: int

    @property
    def covers_group(self) -> bool:
        return self.last_row == Window.unboundedFollowing


def running(aggregate: Aggregate, value: ColumnOrName) -> ScanAggregate:
    """Aggregate over the group's rows up to and including the current row."""
    return ScanAggregate(aggregate, value, Window.currentRow)


def preceding(aggregate: Aggregate, value: ColumnOrName) -> ScanAggregate:
    """Aggregate over the group's rows before the current row; null for the first row."""
    return ScanAggregate(aggregate, value, -1)


def overall(aggregate: Aggregate, value: ColumnOrName) -> ScanAggregate:
    """Aggregate over all rows in the group."""
    return ScanAggregate(aggregate, value, Window.unboundedFollowing)


def row_number() -> ScanAggregate:
    """Number the rows in each group, starting at 1."""
    return running(F.sum, lit(1))


def group_size() -> ScanAggregate:
    """Count the rows in each group."""
    return overall(F.sum, lit(1))


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed in ``order_by`` order within each group of ``keys``.

    ``order_by`` should be unique within a group: tied rows stay in one partition, but their order
    is nondeterministic.
    """
    # Range boundaries are sampled. Materialize so that both reads below see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    num_partitions = len(partitioned_df.inputFiles())
    local_columns = _build_window_columns(["_slice", *keys], order_by, aggregates)
    if num_partitions == 1:
        return partitioned_df.withColumns(local_columns).drop("_slice")

    def merge_partial_aggregates(name: str, spec: ScanAggregate) -> Column:
        combine = coalesce if spec.covers_group else _COMBINE[spec.aggregate]
        return combine(col("_carried")[name], local_columns[name]).alias(name)

    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .withColumn("_piece", struct("_slice", *keys))
        .join(
            broadcast(_compute_boundary_aggregates(partitioned_df, keys, aggregates)),
            "_piece",
            "left",
        )
        .select(
            *df.columns,
            *(
                merge_partial_aggregates(name, spec)
                for name, spec in aggregates.items()
            ),
        )
    )


def add_running_aggregates_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: ScanAggregate,
) -> DataFrame:
    """Apply :func:`add_running_aggregates` to hot keys and a plain window to all other keys.

    Intended for materialized input in which most groups are small.
    """
    return transform_with_skew_split(
        df,
        keys,
        ordinary=lambda non_skewed_df: non_skewed_df.withColumns(
            _build_window_columns(keys, order_by, aggregates)
        ),
        hot=lambda skewed_df: add_running_aggregates(
            skewed_df, keys, order_by, **aggregates
        ),
    )


def add_running_aggregates_in_passes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    apply_passes: Callable[[DataFrame, Scanner], DataFrame],
) -> DataFrame:
    """Like :func:`add_running_aggregates_by_group_size`, for aggregates that use earlier results.

    ``apply_passes`` receives a DataFrame and a scanner to call once per pass. For small groups,
    all passes share one shuffle and one sort.
    """

    def scan_with_window(
        non_skewed_df: DataFrame, **aggregates: ScanAggregate
    ) -> DataFrame:
        return non_skewed_df.withColumns(
            _build_window_columns(keys, order_by, aggregates)
        )

    def scan_with_range_partitions(
        skewed_df: DataFrame, **aggregates: ScanAggregate
    ) -> DataFrame:
        return add_running_aggregates(skewed_df, keys, order_by, **aggregates)

    return transform_with_skew_split(
        df,
        keys,
        ordinary=lambda non_skewed_df: apply_passes(non_skewed_df, scan_with_window),
        hot=lambda skewed_df: apply_passes(skewed_df, scan_with_range_partitions),
    )


def with_global_ranks(df: DataFrame, **measures: str) -> DataFrame:
    """Add a descending global rank column for each named measure.

    The rank is 1 plus the number of rows with a greater value, so ties share a rank.
    ``df`` is read several times and should be materialized.
    """
    ranked_df = df
    for rank_col, measure_col in measures.items():
        value_counts = df.groupBy(measure_col).agg(count("*").alias("_ties"))
        ranks = add_running_aggregates(
            value_counts, [], [desc(measure_col)], _through=running(F.sum, "_ties")
        ).select(measure_col, (col("_through") - col("_ties") + 1).alias(rank_col))
        ranked_df = skew_join(ranked_df, ranks, [measure_col], sample_from=df)
    return ranked_df


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, ScanAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        name: spec.aggregate(spec.value).over(
            window.rowsBetween(Window.unboundedPreceding, spec.last_row)
        )
        for name, spec in aggregates.items()
    }


def _compute_boundary_aggregates(
    partitioned_df: DataFrame, keys: Sequence[str], aggregates: dict[str, ScanAggregate]
) -> DataFrame:
    """Compute cross-partition aggregates for the first and last group of each partition."""
    partial_aggregates = struct(*keys, *aggregates)
    boundary_groups = (
        partitioned_df.groupBy("_slice", *keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .groupBy("_slice")
        .agg(
            array_distinct(
                array(F.min(partial_aggregates), F.max(partial_aggregates))
            ).alias("_ends")
        )
        .select("_slice", inline("_ends"))
    )
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")

    def aggregate_across_partitions(name: str, spec: ScanAggregate) -> Column:
        frame_end = Window.unboundedFollowing if spec.covers_group else -1
        frame = cross_partition_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return spec.aggregate(name).over(frame).alias(name)

    return boundary_groups.select(
        struct("_slice", *keys).alias("_piece"),
        struct(
            *(
                aggregate_across_partitions(name, spec)
                for name, spec in aggregates.items()
            )
        ).alias("_carried"),
    )
