"""Exact set overlap and similarity joins that avoid enumerating every pair with a shared item.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik 2006; Xiao, Wang, Lin and Yu 2008).
Items are ordered globally by ascending frequency. If two sets share at least t items, the rarest
shared item precedes t - 1 others in both, so their prefixes still intersect after each drops its
t - 1 most frequent items. This removes the frequent items that would pair nearly all sets.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallychain.operators.joins import skew_join
from tallychain.operators.sizing import get_shuffle_partitions
from tallychain.storage.scratch import materialize

# Sets that share an item are compared in tiles of about this many sets per side, one task per tile.
TILE_SIZE = 1_000
_BITMAP_WORDS = 3
_PAIR_COLUMNS = ("owner_a", "owner_b")


def find_overlapping_sets(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find all pairs of owners with at least ``min_overlap`` items in common.

    ``members`` is a materialized table of distinct ``(owner, item)``; sets may be of any size.
    Returns ``owner_a < owner_b``, set sizes ``size_a`` and ``size_b``, and the ``shared`` count.
    """
    group_cols = ["owner_a", "owner_b", "size_a", "size_b"]
    items_to_verify = materialize(
        find_overlap_candidates(members, min_overlap).withColumn(
            "item", explode_outer("unsure")
        )
    )
    return (
        skew_join(
            items_to_verify,
            members.withColumn("held", lit(1)),
            ["owner", "item"],
            "left",
        )
        .groupBy(*group_cols)
        .agg((F.max("sure") + count("held")).alias("shared"))
        .filter(col("shared") >= min_overlap)
    )


def find_overlap_candidates(members: DataFrame, min_overlap: int) -> DataFrame:
    """Find candidate pairs that may share at least ``min_overlap`` items.

    A pair's overlap is the confirmed count ``sure`` plus the ``unsure`` items in ``owner``'s set.

    The items dropped from a set's prefix form its suffix (``tail``). A shared item that is not in
    both prefixes is in the suffix that starts at the rarer item, and in either the other suffix or
    the other prefix. A small Bloom filter of that prefix rules out most such items, so pairs with
    only incidental overlap are pruned before being materialized.
    """
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    sizes = materialize(sizes.filter(col("size") >= min_overlap))
    eligible = materialize(skew_join(members, sizes.select("owner"), ["owner"]))
    shared_members = materialize(skew_join(eligible, _shared_items(eligible), ["item"]))

    # Spark applies the per-owner rank limit before the shuffle, so large sets do not cause skew.
    frequency_key = struct("holders", "item")
    frequency_rank = row_number().over(
        Window.partitionBy("owner").orderBy(frequency_key.desc())
    )
    suffix_items = materialize(
        shared_members.withColumn("place", frequency_rank).filter(
            col("place") < min_overlap
        )
    )
    prefixes = materialize(
        shared_members.join(suffix_items, ["owner", "item"], "left_anti")
    )

    suffixes = suffix_items.groupBy("owner").agg(
        sort_array(collect_list(frequency_key)).alias("tail")
    )
    words = (bit_or(_item_bitmask(col("item"), word)) for word in range(_BITMAP_WORDS))
    bitmaps = prefixes.groupBy("owner").agg(array(*words).alias("bitmap"))
    summaries = sizes.join(bitmaps, "owner").join(suffixes, "owner", "left")
    summaries = materialize(summaries.withColumn("tail", coalesce("tail", array())))
    prefix_overlaps = _count_prefix_overlaps(prefixes)
    pairs = _join_owner_columns(
        prefix_overlaps,
        summaries,
        prefixes.select("owner", "owner").toDF(*_PAIR_COLUMNS),
    )

    def when_suffix_a_first(then_col: str, else_col: str) -> Column:
        is_suffix_a_first = get("tail_a", 0) <= get("tail_b", 0)
        return when(is_suffix_a_first, col(then_col)).otherwise(col(else_col))

    def may_be_in_prefix(item: Column) -> Column:
        bitmap = when_suffix_a_first("bitmap_b", "bitmap_a")
        bit_checks = (
            bitmap[word].bitwiseAND(_item_bitmask(item, word)) != 0
            for word in range(_BITMAP_WORDS)
        )
        return reduce(and_, bit_checks)

    suffix_overlap = array_intersect("tail_a.item", "tail_b.item")
    unmatched_items = array_except(
        when_suffix_a_first("tail_a.item", "tail_b.item"), suffix_overlap
    )
    return pairs.select(
        *_PAIR_COLUMNS,
        "size_a",
        "size_b",
        (col("count") + F.size(suffix_overlap)).alias("sure"),
        F.filter(unmatched_items, may_be_in_prefix).alias("unsure"),
        when_suffix_a_first("owner_b", "owner_a").alias("owner"),
    ).filter(col("sure") + F.size("unsure") >= min_overlap)


def _item_bitmask(item: Column, word_index: int) -> Column:
    """Return an item's single-bit mask for one word of the bitmap."""
    bit_position = pmod(F.hash(item, lit(word_index)), 64)
    return call_function("shiftleft", lit(1).cast("long"), bit_position)


def _count_prefix_overlaps(prefixes: DataFrame) -> DataFrame:
    """Return each pair's ``count`` of shared prefix items, using only upper-triangular tiles."""
    owner_a = col("a.owner")
    owner_b = col("b.owner")
    tile_row = col("tile_row")
    tile_column = col("tile_column")
    return (
        _tiled_prefix_join(prefixes, prefixes, tiles_wanted=tile_row <= tile_column)
        .filter((tile_row < tile_column) | (owner_a < owner_b))
        .groupBy(
            least(owner_a, owner_b).alias("owner_a"),
            greatest(owner_a, owner_b).alias("owner_b"),
        )
        .count()
    )


def find_similar_sets(sets: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least ``min_similarity``.

    ``sets`` is a materialized table of ``(owner, items)`` whose arrays have no duplicates. Returns
    ``owner_a < owner_b`` and the exact ``similarity``.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - overlap
        return (
            overlap * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    members = sets.select(
        "owner",
        array_size("items").cast("long").alias("size"),
        explode("items").alias("item"),
    )
    # ``remaining`` is an upper bound on a pair's overlap when this is its rarest shared item.
    frequency_window = Window.partitionBy("owner").orderBy(
        desc("holders"), desc("item")
    )
    remaining = col("remaining")
    size = col("size")
    probe_prefixes = materialize(
        skew_join(members, _shared_items(members), ["item"])
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(meets_threshold(remaining, size, remaining))
    )
    index_prefixes = probe_prefixes.filter(meets_threshold(remaining, size, size))
    candidates = materialize(
        _tiled_prefix_join(index_prefixes, probe_prefixes, tiles_wanted=lit(True))
        .filter(struct("a.size", "a.owner") < struct("b.size", "b.owner"))
        .filter(
            meets_threshold(
                least("a.remaining", "b.remaining"), col("a.size"), col("b.size")
            )
        )
        .select(
            least("a.owner", "b.owner").alias("owner_a"),
            greatest("a.owner", "b.owner").alias("owner_b"),
        )
        .distinct()
    )
    overlap = array_size(array_intersect("items_a", "items_b")).cast("long")
    size_a = array_size("items_a")
    size_b = array_size("items_b")
    return (
        _join_owner_columns(candidates, sets, sample_from=candidates)
        .filter(meets_threshold(overlap, size_a, size_b))
        .select(
            "owner_a",
            "owner_b",
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )


def _shared_items(members: DataFrame) -> DataFrame:
    """Return the items that appear in more than one set, with their frequency as ``holders``."""
    return (
        members.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )


def _tiled_prefix_join(
    left: DataFrame, right: DataFrame, tiles_wanted: Column
) -> DataFrame:
    """Join two prefix tables, aliased ``a`` and ``b``, on ``item`` in tiles of bounded size."""
    tile_count = ceil(col("holders") / TILE_SIZE)
    owner_tile = pmod(xxhash64("owner"), tile_count)
    all_tiles = explode(sequence(lit(0), tile_count - 1))
    join_keys = ["item", "tile_row", "tile_column"]

    def assign_tiles(df: DataFrame, tile_row: Column, tile_column: Column) -> DataFrame:
        # The join output is much larger than its input, so AQE must not coalesce these partitions.
        tiled = df.select(
            "*", tile_row.alias("tile_row"), tile_column.alias("tile_column")
        )
        return tiled.filter(tiles_wanted).repartition(
            get_shuffle_partitions(df), *join_keys
        )

    return (
        assign_tiles(left, owner_tile, all_tiles)
        .alias("a")
        .join(assign_tiles(right, all_tiles, owner_tile).alias("b"), join_keys)
    )


def _join_owner_columns(
    pairs: DataFrame, owners: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Add the columns of ``owners`` for both sides of a pair, suffixed ``_a`` and ``_b``."""
    joined = pairs
    for side in "ab":
        renamed = owners.toDF(*(f"{name}_{side}" for name in owners.columns))
        joined = skew_join(joined, renamed, [f"owner_{side}"], sample_from=sample_from)
    return joined
