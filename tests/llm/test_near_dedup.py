"""Test sketches against theoretical bounds, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tallychain.llm import queries, shingles
from tallychain.llm.components import link_components
from tallychain.llm.crosscheck import NEAR_DUPLICATES_SQL
from tallychain.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tests.llm.support import make_documents, query_documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, make_parquet_df


def find_connected_components(vertices, edges) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def brute_force_near_dedup(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def random_sets(
    seed: int, num_shared: int, num_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    elements = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + 2 * num_unique, np.uint64
    )
    return elements[num_unique:], elements[: num_shared + num_unique]


@pytest.mark.parametrize(("common", "own"), [(1, 1), (30, 5), (3000, 500)])
def test_sketches_estimate_jaccard_no_worse_than_independent_hashes(common, own):
    estimates = []
    for seed in range(100):
        left, right = (
            shingles.similarity_sketch(x, 192) for x in random_sets(seed, common, own)
        )
        estimates.append((left == right).mean())
    jaccard = common / (common + 2 * own)
    assert np.mean(estimates) == pytest.approx(jaccard, abs=0.012)
    assert np.std(estimates) < 1.2 * np.sqrt(jaccard * (1 - jaccard) / 192)


def test_single_element_sketch_fills_every_bin():
    assert len(set(shingles.similarity_sketch(np.array([7], np.uint64), 192))) == 192


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    for seed in range(50):
        left, right = map(
            int.from_bytes, map(shingles.parity_bitmap, random_sets(seed, 200, 20))
        )
        assert 25 < (left ^ right).bit_count() <= 40


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    chain_words = generate_text("chain", 200).split()
    boundary_words = generate_text("edge", 24).split()
    long_text = generate_text("long", 60_000)
    rows = [
        *(
            (20 - step, " ".join(chain_words[5 * step : 5 * step + 100]))
            for step in range(10)
        ),
        (30, " ".join(boundary_words)),
        (31, " ".join(boundary_words[:21])),
        (32, " ".join(boundary_words[4:])),
        *enumerate(
            [None, "", " \n", "", "Two words", "two\tWORDS", "É", "é", "a b", "a b"], 40
        ),
        (-1, long_text),
        (51, apply_random_edits(long_text, 50, random.Random(0))),
        (52, long_text[: len(long_text) // 2] + generate_text("other half", 30_000)),
    ]
    docs_df = make_documents(spark, [*rows, rows[0], (None, long_text)])
    actual = near_duplicate_groups(docs_df, SimilarityConfig(percent=85)).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows, 85))
    assert {(20, 11), (31, 30), (32, 32), (51, -1)} <= {
        (row[0], row[2]) for row in actual
    }


def test_finds_duplicates_in_skewed_bucket_with_unmatched_first_document(cluster):
    """Single-value LSH bands put most documents in one bucket, so tiling must find the pairs."""
    rng = random.Random(1)
    base_text = generate_text("base", 300)
    centres = [apply_random_edits(base_text, 6, rng) for _ in range(4)]
    rows = [
        (0, apply_random_edits(base_text, 9, rng)),
        (1, apply_random_edits(base_text, 9, rng)),
        (2, apply_random_edits(base_text, 9, rng)),
    ]
    rows += [
        (doc_id, apply_random_edits(centres[doc_id % 4], doc_id % 7, rng))
        for doc_id in range(3, 130)
    ]
    rows += [(doc_id, centres[0]) for doc_id in range(200, 270)]
    config = SimilarityConfig(percent=85, bands=6, band_size=1, tile_side=40)
    actual = near_duplicate_groups(make_documents(cluster, rows), config).collect()
    assert_same_rows(actual, brute_force_near_dedup(rows, 85))


def test_verifies_candidates_beyond_the_first_few(spark, monkeypatch):
    """All-zero bitmaps let every pair pass the prefilter; the only match is the last candidate."""
    monkeypatch.setattr(shingles, "parity_bitmap", lambda hashes: bytes(8))
    rng = random.Random(3)
    base_text = generate_text("base", 300)
    rows = [(doc_id, apply_random_edits(base_text, 4, rng)) for doc_id in range(40)]
    rows.append((40, apply_random_edits(rows[-1][1], 1, rng)))
    config = SimilarityConfig(percent=95, bands=2, band_size=1)
    actual_df = near_duplicate_groups(make_documents(spark, rows), config)
    assert collect_sorted_rows(
        actual_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(40, 39)]


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    actual_df = link_components(
        make_parquet_df(spark, edges, "src long, dst long"), links_per_task=40
    )
    assert dict(collect_sorted_rows(actual_df)) == find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    columns, expected = query_documents(sample, NEAR_DUPLICATES_SQL)
    actual_df = queries.near_duplicates(spark, str(sample))
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)
