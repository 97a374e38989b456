"""Compare the skew-safe operators with plain Python implementations on inputs with a hot key."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tallychain.operators import overlap, sizing
from tallychain.operators.asof import asof_join
from tallychain.operators.joins import join_small_lookup, repeated_join, skew_join
from tallychain.operators.quantiles import value_frequencies, quantile, with_medians
from tallychain.operators.ranking import first_per_key, top_k
from tallychain.operators.scans import (
    overall,
    row_number,
    preceding,
    running,
    add_running_aggregates,
    add_running_aggregates_by_group_size,
    with_global_ranks,
)
from tallychain.operators.sessions import merge_intervals
from tallychain.session import bind_to_session, clone_session
from tallychain.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    collect_sorted_rows,
    make_parquet_df,
)


def skewed_key(rng: Random) -> int:
    return 5 if rng.random() < 0.6 else rng.randrange(12)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(cluster, keys):
    rng = Random(1)
    rows = [
        (skewed_key(rng) or None, order, rng.choice([None, *range(-5, 9)]))
        for order in range(400)
    ]
    result = add_running_aggregates(
        make_parquet_df(cluster, rows, "key long, order long, value long"),
        keys,
        [desc("order")],
        place=row_number(),
        so_far=running(F.sum, "value"),
        least_before=preceding(F.min, "value"),
        total=overall(F.sum, "value"),
    )

    def aggregate(agg_fn, group):
        values = [value for *_, value in group if value is not None]
        return agg_fn(values) if values else None

    groups = group_by_key(
        (row[0] if keys else None, row) for row in reversed(rows)
    ).values()
    expected = [
        (
            *row,
            n + 1,
            aggregate(sum, group[: n + 1]),
            aggregate(min, group[:n]),
            aggregate(sum, group),
        )
        for group in groups
        for n, row in enumerate(group)
    ]
    assert_same_rows(result.collect(), expected)


def test_running_aggregates_distribute_single_group_across_partitions(cluster):
    df = cluster.range(4_000).withColumn("key", lit("hot"))
    assert (
        max_partition_fraction(
            add_running_aggregates(df, ["key"], ["id"], place=row_number())
        )
        < 0.35
    )


@pytest.fixture
def one_hot_group(cluster):
    id_col = col("id")
    key = when(id_col % 2 == 0, 0).otherwise(id_col % 700)
    return materialize(cluster.range(8_000).select("id", key.alias("key")))


def test_only_skewed_groups_are_split_across_partitions(one_hot_group):
    numbered = add_running_aggregates_by_group_size(
        one_hot_group, ["key"], ["id"], place=row_number()
    )
    groups = group_by_key((row.key, row.id) for row in one_hot_group.collect())
    expected = [
        (n, key, i + 1)
        for key, ids in groups.items()
        for i, n in enumerate(sorted(ids))
    ]
    assert_same_rows(numbered.collect(), expected)
    assert max_partition_fraction(numbered) < 0.2


def test_with_medians_handles_skewed_and_regular_groups(one_hot_group):
    result = with_medians(one_hot_group, ["key"], "id")
    groups = group_by_key((row.key, row.id) for row in one_hot_group.collect())
    group_stats = {key: (median_low(ids), len(ids)) for key, ids in groups.items()}
    expected = [(n, key, *group_stats[key]) for key, ids in groups.items() for n in ids]
    assert_same_rows(result.collect(), expected)
    assert max_partition_fraction(result) < 0.2


def test_ties_share_a_rank(cluster):
    df = make_parquet_df(cluster, enumerate([7, 9, 7, 1, 9, 9]), "id long, size long")
    ranked = with_global_ranks(df, rank="size")
    assert [rank for _, rank in collect_sorted_rows(ranked, "id", "rank")] == [
        4,
        1,
        4,
        6,
        1,
        1,
    ]


def test_quantiles_are_exact(cluster):
    rng, percentiles = Random(2), (1, 10, 50, 99, 100)
    rows = [(skewed_key(rng), rng.randrange(150)) for _ in range(600)]
    rows += [(99, value) for value in range(30)]
    frequencies = value_frequencies(
        make_parquet_df(cluster, rows, "key long, value long"), ["key"], "value"
    )
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(Fraction(p * len(values), 100)) - 1]
                for p in percentiles
            ),
        )
        for key, values in group_by_key(rows).items()
    ]
    quantiles = frequencies.groupBy("key").agg(
        *(quantile("value", p) for p in percentiles)
    )
    assert_same_rows(quantiles.collect(), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_the_nearest_row(cluster, forward):
    rng = Random(3)
    left = [(skewed_key(rng), rng.randrange(60)) for _ in range(300)]
    right = [(skewed_key(rng), rng.randrange(10, 50), tag) for tag in range(40)]
    joined = asof_join(
        make_parquet_df(cluster, left, "key long, time long"),
        make_parquet_df(cluster, right, "key long, time long, tag long"),
        ["key"],
        "time",
        forward,
    )

    def find_nearest(key, time):
        candidates = [
            (t, tag)
            for k, t, tag in right
            if k == key and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=None)

    assert_same_rows(joined.collect(), [(*row, find_nearest(*row)) for row in left])


class TestSkewJoin:
    @pytest.fixture
    def sides(self, cluster):
        id_col = col("id")
        key = when(id_col % 5 < 3, 4).when(id_col % 50 != 4, id_col % 1_000)
        facts = materialize(cluster.range(20_000).select(key.alias("key"), "id"))
        lookup = materialize(
            cluster.range(900).select((id_col % 600).alias("key"), id_col.alias("n"))
        )
        return facts, lookup

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, sides, how):
        facts, lookup = sides
        salted = skew_join(facts, lookup, ["key"], how)
        plain = facts.join(lookup, "key", how)
        assert "_lane" in get_physical_plan(salted) and salted.columns == plain.columns
        assert Counter(salted.collect()) == Counter(plain.collect())

    def test_hot_key_is_distributed_across_partitions(self, sides):
        joined = skew_join(*sides, ["key"]).select(
            "key", spark_partition_id().alias("task")
        )
        assert len({row.task for row in joined.collect() if row.key == 4}) > 1

    def test_small_lookup_is_broadcast(self, spark):
        plan = get_physical_plan(
            skew_join(spark.range(10**12), spark.range(10), ["id"])
        )
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_join_small_lookup_broadcasts_only_within_size_limit(
        self, cluster, sides, monkeypatch
    ):
        assert "_lane" in get_physical_plan(join_small_lookup(*sides, ["key"]))
        broadcast_session = clone_session(
            cluster, {"spark.sql.autoBroadcastJoinThreshold": "1"}
        )
        sides = [bind_to_session(side, broadcast_session) for side in sides]
        assert "hashpartitioning" not in get_physical_plan(
            join_small_lookup(*sides, ["key"])
        )
        monkeypatch.setattr(sizing, "_SHORT_LIST_BYTES", 100)
        assert "_lane" in get_physical_plan(join_small_lookup(*sides, ["key"]))

    def test_repeated_joins_reuse_cached_shuffled_facts(self, sides):
        facts, lookup = sides
        with repeated_join(facts, ["key"]) as cached_facts:
            for subset in (lookup, lookup.filter("n > 300")):
                assert (
                    cached_facts.join(subset).count()
                    == facts.join(subset, "key").count()
                )
            assert "InMemoryTableScan" in get_physical_plan(cached_facts.join(lookup))

    def test_results_are_recomputed_after_executor_loss(self, cluster, sides):
        facts, lookup = sides
        with repeated_join(facts, ["key"]) as cached_facts:
            joined = cached_facts.join(
                add_running_aggregates(lookup, [], ["n"], place=row_number())
            )
            expected = Counter(joined.collect())
            simulate_executor_loss(cluster)
            assert Counter(joined.collect()) == expected

    def test_rejects_full_outer_join(self, spark):
        with pytest.raises(ValueError):
            skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_top_k_breaks_ties_by_key(spark):
    df = make_parquet_df(
        spark, [("b", 5), ("c", 9), ("a", 5), ("d", 1)], "key string, total long"
    )
    assert collect_sorted_rows(top_k(df, "total", "key", 2), "rank", "key") == [
        (1, "c"),
        (2, "a"),
    ]


def test_first_per_key_reduces_before_the_shuffle(spark):
    result = first_per_key(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")]
    )
    assert "Partial" in get_physical_plan(result).partition("Exchange")[2]
    assert collect_sorted_rows(result) == [(98, 0), (99, 1)]


@pytest.mark.parametrize("min_shared", [1, 4])
def test_overlapping_sets_match_brute_force(spark, monkeypatch, min_shared):
    monkeypatch.setattr(overlap, "TILE_SIZE", 7)
    rng = Random(4)
    sets = {
        owner: {0, *(int(rng.paretovariate(0.6)) for _ in range(rng.randrange(25)))}
        for owner in range(60)
    }
    members = [(owner, item) for owner, items in sets.items() for item in items]
    result = overlap.find_overlapping_sets(
        make_parquet_df(spark, members, "owner long, item long"), min_shared
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    assert expected
    assert_same_rows(result.collect(), expected)


def test_frequent_items_produce_few_candidate_pairs(spark):
    rng = Random(6)
    sets = [{*rng.sample(range(24), 6), 100 + owner // 2} for owner in range(700)]
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    members = make_parquet_df(spark, rows, "owner long, item long")
    overlap_counts = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(700), 2)
    }
    expected = [
        (*pair, 7, 7, count) for pair, count in overlap_counts.items() if count >= 5
    ]
    assert_same_rows(overlap.find_overlapping_sets(members, 5).collect(), expected)
    assert (
        100
        < len(expected)
        <= overlap.find_overlap_candidates(members, 5).count()
        < 2 * len(expected)
    )


def test_items_in_every_set_do_not_cause_cartesian_product(spark):
    # A self-join on the four common items would produce twenty billion rows.
    rare_item = col("id") + 10
    items = array(*map(lit, range(4)), rare_item, rare_item + 1)
    members = spark.range(100_000).select(
        col("id").alias("owner"), explode(items).alias("item")
    )
    assert overlap.find_overlapping_sets(materialize(members), 5).count() == 99_999


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_match_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(overlap, "TILE_SIZE", 7)
    rng = Random(5)
    sets = [
        {*rng.sample(range(13), rng.randrange(4, 13)), *rng.choice([[], [100 + owner]])}
        for owner in range(120)
    ]
    df = make_parquet_df(
        spark, enumerate(map(list, sets)), "owner long, items array<long>"
    )
    pairs = [
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in combinations(range(len(sets)), 2)
    ]
    assert any(similarity == threshold for *_, similarity in pairs)
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    ]
    assert_same_rows(overlap.find_similar_sets(df, threshold).collect(), expected)


def test_merges_intervals_within_max_gap(cluster):
    intervals = [
        ("a", 0, 0),
        ("a", 10, 10),
        ("a", 21, 21),
        ("a", 22, 90),
        ("a", 40, 41),
        ("a", 100, 100),
    ]
    df = make_parquet_df(
        cluster, [*intervals, ("b", 5, 5)], "key string, start_time long, end_time long"
    )
    merged = merge_intervals(df.withColumn("n", lit(1)), "key", max_gap=10)
    assert collect_sorted_rows(merged) == [
        ("a", 0, 10, 2),
        ("a", 21, 100, 4),
        ("b", 5, 5, 1),
    ]
