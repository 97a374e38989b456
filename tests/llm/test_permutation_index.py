"""Test Spearman footrule distance against its definition, and search against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tallychain.llm import queries
from tallychain.llm.permutation_index import InvertedFiles, PermutationIndex, recall
from tests.llm.support import read_sample_rows, table
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_ids: list[int], k: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    result = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :k
        ]
        result += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, 1)
        ]
    return result


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    query, *permutations = (rng.permutation(30)[:8].tolist() for _ in range(50))

    def get_rank(pivot: int, permutation: list[int]) -> int:
        return permutation.index(pivot) if pivot in permutation else 8

    expected = [
        sum(abs(get_rank(p, query) - get_rank(p, permutation)) for p in range(30))
        for permutation in permutations
    ]
    assert (
        InvertedFiles(np.array(permutations)).footrule(np.array(query)).tolist()
        == expected
    )


def test_search_handles_edge_cases_and_ties(spark):
    valid_rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (1, [2, -1]),
        (2, [-1, 0]),
        (4, [0.5, 0]),
        (5, [1e-200, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    input_rows = [
        *valid_rows[:4],
        (4, [0.5]),
        *valid_rows[5:],
        valid_rows[1],
        (None, [9, 9]),
    ]
    input_rows += enumerate(invalid_vectors, 6)
    vectors_df = table(spark, input_rows, VECTOR_SCHEMA)
    actual = PermutationIndex.build(vectors_df).search(vectors_df).collect()
    assert_same_rows(actual, brute_force_knn(valid_rows, list(range(6)), 20))


def test_search_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert PermutationIndex.build(empty_df).search(single_row_df).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df).collect() == index.search(single_row_df).collect() == []
    )


def test_sharded_search_handles_varying_norms_and_duplicate_vectors(cluster):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(4500, 24)) * rng.lognormal(sigma=0.5, size=(4500, 1))
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist()))
    vectors_df = table(cluster, rows, VECTOR_SCHEMA)
    index = PermutationIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = index.search(queries_df, k=10, rerank_share=1, rows_per_task=80)
    assert_same_rows(
        exact_df.collect(), brute_force_knn(rows, list(range(0, 4500, 50)), 10)
    )
    assert recall(index.search(queries_df, k=10, rows_per_task=2000), exact_df) >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_datasets(spark, data_dir, scale):
    rows = read_sample_rows(data_dir / scale, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    actual = queries.nearest_neighbours(spark, str(data_dir / scale)).collect()
    true_positives = [
        row for row in actual if (row.query_id, row.vec_id) in expected_scores
    ]
    assert len(actual) == len(expected) and len(true_positives) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(expected_scores[row[0], row[2]], rel=1e-12)
        for row in true_positives
    )
