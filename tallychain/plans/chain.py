"""Blockchain structure: gap detection, fork detection and main chain selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from tallychain.graph.forest import find_ancestors, find_roots
from tallychain.operators.joins import skew_join
from tallychain.operators.ranking import first_per_key
from tallychain.operators.scans import preceding, running, add_running_aggregates
from tallychain.sources.views import latest
from tallychain.storage.scratch import materialize


def chain_continuity_audit(blocks: DataFrame) -> DataFrame:
    """Report discontinuities in the block export. A single unbroken chain returns no rows.

    A ``gap`` is a range of missing block numbers, a ``fork`` is a number with several blocks, and
    a ``broken_link`` is a number with blocks whose parent hash matches none of the blocks present
    at the previous number.
    """
    number = col("number")
    prev_number = col("number_below")
    block_counts = (
        _link_parent_blocks(blocks)
        .groupBy("number")
        .agg(
            count("*").alias("blocks"),
            count_if(col("parent").isNull()).alias("orphans"),
        )
    )

    def build_finding(
        name: str, first_number: Column, last_number: Column, block_count: Column
    ) -> Column:
        return struct(
            lit(name).alias("finding"),
            first_number.alias("first_number"),
            last_number.alias("last_number"),
            block_count.alias("block_count"),
        )

    missing_count = try_subtract(number, prev_number + 1)
    findings = array(
        when(
            prev_number + 1 < number,
            build_finding("gap", prev_number + 1, number - 1, missing_count),
        ),
        when(col("blocks") > 1, build_finding("fork", number, number, col("blocks"))),
        when(
            (prev_number + 1 == number) & (col("orphans") > 0),
            build_finding("broken_link", number, number, col("orphans")),
        ),
    )
    return (
        add_running_aggregates(
            block_counts, [], ["number"], number_below=preceding(F.max, "number")
        )
        .select(inline(findings))
        .filter(col("finding").isNotNull())
    )


def main_chain_selection(blocks: DataFrame) -> DataFrame:
    """Label each block with its tree's root and tip, and whether it is on the path between them.

    A block with no parent in the export is a root; a tree's tip is its highest block, with ties
    broken by hash. Forks are rare, so each fork-free segment is collapsed into one node and only
    the small forest of segments is traversed.
    """
    segmented_blocks = materialize(
        _with_chain_segments(materialize(_link_parent_blocks(blocks)))
    )
    forest = materialize(_build_segment_forest(segmented_blocks))
    roots = find_roots(forest).select("node", "root").toDF("stretch", "root_hash")

    highest_first = [desc("number"), "hash"]
    segment_ends = materialize(
        first_per_key(segmented_blocks, ["stretch"], highest_first).join(
            roots, "stretch"
        )
    )
    tips = first_per_key(segment_ends, ["root_hash"], highest_first)
    tip_hashes = tips.select("root_hash", col("hash").alias("tip_hash"))
    main_segments = _find_main_chain_segments(forest, segment_ends, tips).withColumn(
        "is_main", lit(True)
    )
    segments = materialize(
        skew_join(roots, tip_hashes, ["root_hash"]).join(
            main_segments, "stretch", "left"
        )
    )
    return skew_join(segmented_blocks, segments, ["stretch"]).select(
        "hash",
        "number",
        "root_hash",
        "tip_hash",
        col("is_main").isNotNull().alias("on_main_chain"),
    )


def _link_parent_blocks(blocks: DataFrame) -> DataFrame:
    """Return each block's ``hash``, ``number`` and ``parent``.

    ``parent`` is the parent hash if that block exists at the previous number, and null otherwise.
    """
    numbered_blocks = materialize(
        latest(blocks)
        .filter(col("number").isNotNull())
        .select("hash", "number", "parent_hash")
    )
    parents = numbered_blocks.select(
        col("hash").alias("parent_hash"),
        try_add("number", lit(1)).alias("number"),
        col("hash").alias("parent"),
    )
    return skew_join(numbered_blocks, parents, ["parent_hash", "number"], "left").drop(
        "parent_hash"
    )


def _with_chain_segments(linked_blocks: DataFrame) -> DataFrame:
    """Add ``stretch``, the hash of the first block in each block's fork-free segment.

    A block extends its parent's segment if each is the only block at its number. A tree can
    therefore only branch at the end of a segment, and a segment is either entirely on the main
    chain or entirely off it.
    """
    forks = linked_blocks.groupBy("number").count().filter(col("count") > 1)
    fork_boundaries = forks.select(
        explode(array("number", try_add("number", lit(1)))).alias("number"),
        lit(True).alias("contested"),
    ).distinct()
    is_segment_start = col("parent").isNull() | col("contested").isNotNull()
    latest_segment_start = running(
        F.max, when(is_segment_start, struct("number", "hash"))
    )
    flagged_blocks = skew_join(linked_blocks, fork_boundaries, ["number"], "left")
    return add_running_aggregates(
        flagged_blocks, [], ["number", "hash"], start=latest_segment_start
    ).select("hash", "number", "parent", col("start.hash").alias("stretch"))


def _build_segment_forest(segmented_blocks: DataFrame) -> DataFrame:
    """Return each segment as a ``node`` whose ``parent`` is the segment it branches from."""
    segment_starts = segmented_blocks.filter(col("hash") == col("stretch"))
    segment_lookup = segmented_blocks.select("hash", "stretch").toDF(
        "parent", "parent_stretch"
    )
    linked_segments = skew_join(segment_starts, segment_lookup, ["parent"], "left")
    return linked_segments.select("stretch", "parent_stretch").toDF("node", "parent")


def _find_main_chain_segments(
    forest: DataFrame, segment_ends: DataFrame, tips: DataFrame
) -> DataFrame:
    """Return every segment (``stretch``) on the path from a tip to its root.

    The main chain has a block at every number, so it includes each segment whose last block is the
    only one at that number in its tree. Seeding the traversal with those segments as well leaves
    only the forks to traverse.
    """
    uncontested_segments = (
        segment_ends.groupBy("root_hash", "number")
        .agg(count("*").alias("blocks"), F.min("stretch").alias("stretch"))
        .filter(col("blocks") == 1)
    )
    seed_segments = tips.select("stretch").union(uncontested_segments.select("stretch"))
    return find_ancestors(forest, seed_segments.toDF("node")).toDF("stretch")
