"""Test mixture targets against iterative redistribution, and scheduling against a serial queue."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from tallychain.llm import queries
from tallychain.llm.mixing import plan_mix
from tests.llm.support import (
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def redistribute_capped_shares(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped_weights
            if uncapped_weights[source] * rate > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * rate for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def assert_mixture_shares(rows: list[tuple], shares: list) -> None:
    """Check ``shares`` for ``(doc_id, text, source)`` rows mixed with cycling weights 5, 2, 1."""
    source_sizes = Counter()
    sampled_words = Counter()
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = redistribute_capped_shares(
        source_sizes, dict(zip(sources, cycle([5, 2, 1])))
    )
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([share[:4] for share in shares], expected)
    for share in shares:
        assert share.taken in [share.size * copies for copies in range(4)]
        sampled_words[source_by_doc_id[share.doc_id]] += share.taken
    max_doc_size = max(share.size for share in shares)
    assert 0 <= source_sizes.total() - sampled_words.total() < max_doc_size
    assert all(
        abs(sampled_words[source] - targets[source]) <= 2 * max_doc_size
        for source in sources
    )


def test_mix_handles_skewed_sources_and_edge_cases(cluster):
    doc_counts = {
        "B": 4,
        "a": 13,
        "big": 500,
        "é": 70,
        "\U00010000": 60,
        "￿": 50,
        None: 80,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, None, "big"), (-2, " ", "silent")]
    input_rows = [
        (doc_id, text, None, source)
        for doc_id, text, source in [*rows, rows[0], (None, "x", "a")]
    ]
    docs_df = make_documents(cluster, input_rows)
    mix = plan_mix(docs_df, (5, 2, 1))
    shares = {share.doc_id: share for share in mix.shares().collect()}
    assert_mixture_shares(rows, list(shares.values()))

    doc_epochs_df = mix.sizes.filter("size > 0").select(
        "*", explode(lit([0, 1, 2])).alias("epoch")
    )
    cumulative_words = defaultdict(int)
    finish_times = []
    for row in doc_epochs_df.orderBy(
        "epoch", xxhash64(lit(0), "epoch", "doc_id")
    ).collect():
        cumulative_words[row.source] += row.size
        finish_times.append(
            (
                cumulative_words[row.source] / shares[row.doc_id].target,
                row.doc_id,
                row.size,
            )
        )
    _, ordered_ids, sizes = zip(*sorted(finish_times), strict=True)
    budget = sum(sizes) // 3
    expected = [
        doc_id
        for doc_id, running_total in zip(ordered_ids, accumulate(sizes), strict=True)
        if running_total <= budget
    ]
    sampled_df = mix.draw(docs_df)
    assert (
        sampled_df.columns == docs_df.columns
        and [row.doc_id for row in sampled_df.collect()] == expected
    )


def test_named_weights_with_budget_exceeding_available_data(spark):
    rows = [
        (1, generate_text(1, 100_000), None, "a"),
        (2, "two words", None, None),
        (3, "x", None, "c"),
    ]
    mix = plan_mix(
        make_documents(spark, rows), {"a": 1, None: 2}, budget_share=9, epochs=2
    )
    assert collect_sorted_rows(mix.shares(), "doc_id", "taken") == [
        (1, 200_000),
        (2, 4),
        (3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_mix_handles_empty_input_and_null_text(spark, rows):
    shares_df = plan_mix(make_documents(spark, rows), [1]).shares()
    assert collect_sorted_rows(shares_df) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_sample_corpus_mix_is_consistent_across_spark_configs(spark, cluster, sample):
    shares = queries.source_mix(spark, str(sample)).collect()
    assert_mixture_shares(
        read_sample_rows(sample, "documents", "doc_id", "text", "source"), shares
    )
    assert_same_rows(queries.source_mix(cluster, str(sample)).collect(), shares)
