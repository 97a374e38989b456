"""Maximum inner product search with a permutation index (Amato and Savino 2008).

Each vector is represented by its nearest pivots, ranked by cosine similarity. Similar vectors have
similar pivot rankings, as measured by Spearman's footrule. An inverted index with one posting list
per pivot gives that distance from a query to all vectors without reading them; the closest
candidates are then reranked by exact score.

The index is sharded by id rather than by pivot, so duplicate vectors do not cause skew. Each block
of queries is searched against every shard, and each task emits only its top hits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    try_divide,
    xxhash64,
)

from tallychain.llm.batches import map_arrow_chunks
from tallychain.operators.ranking import first_per_key
from tallychain.storage.scratch import materialize

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_SORT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table of ``vec_id``, ``vector`` and its ``nearest`` pivots."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_pivots: int = 1024,
        prefix_length: int = 128,
        sample_size: int = 4096,
    ) -> PermutationIndex:
        """Index valid ``vec_id`` and ``embedding`` rows by their ``prefix_length`` nearest pivots.

        Pivots are chosen by farthest point sampling from at most ``sample_size`` rows. Vectors that
        are null, empty or all zeros, or contain a null or non-finite value, are dropped, as are
        rows with a null id. Rows are deduplicated by id, keeping the vector that sorts first.
        Shorter vectors are zero-padded.
        """
        valid_vectors = materialize(_clean_vectors(vectors))
        sample = (
            valid_vectors.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        pivots = _farthest_point_sample(
            _normalize_vectors(_to_padded_matrix(sample["vector"].combine_chunks()))[0],
            num_pivots,
        )
        prefix_length = min(prefix_length, len(pivots))
        return cls(
            pivots,
            prefix_length,
            materialize(_with_nearest_pivots(valid_vectors, pivots, prefix_length)),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_share: float = 0.1,
        rows_per_task: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries are cleaned like indexed rows and never match the row with their own id. The score
        is the exact inner product, with ties broken by lowest id. Each shard reranks the closest
        ``rerank_share`` of its vectors by footrule distance, and at least ``10 * k``; a share of 1
        makes the search exact.
        """
        encoded_queries = materialize(
            _with_nearest_pivots(_clean_vectors(queries), self.pivots, self.prefix)
        )
        num_shards, num_blocks = (
            df.count() // rows_per_task + 1 for df in (self.entries, encoded_queries)
        )
        replicated_entries = self.entries.select(
            "*",
            _hash_partition_id("shard", num_shards),
            _explode_partition_ids("block", num_blocks),
        )
        replicated_queries = encoded_queries.select(
            "*",
            _explode_partition_ids("shard", num_shards),
            _hash_partition_id("block", num_blocks),
        )
        hits = (
            replicated_entries.groupBy("shard", "block")
            .cogroup(replicated_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda shard, query_block: _search_shard(
                    shard, query_block, k, rerank_share
                ),
                "query_id long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(retrieved, join_keys, "left")
    (fraction,) = joined.agg(try_divide(F.count("rank"), F.count("*"))).first()
    return 1.0 if fraction is None else fraction


def _hash_partition_id(name: str, num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int").alias(name)


def _explode_partition_ids(name: str, num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1))).alias(name)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return first_per_key(valid_vectors, ["vec_id"], ["vector"])


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def rank_pivots(batch: pa.RecordBatch) -> list:
        unit_vectors = _normalize_vectors(
            _to_padded_matrix(batch["vector"], pivots.shape[1])
        )[0][:, : pivots.shape[1]]
        nearest = np.empty((len(batch), prefix_length), np.int32)
        for start in range(0, len(batch), _SORT_BATCH_SIZE):
            rows = slice(start, start + _SORT_BATCH_SIZE)
            nearest[rows] = np.argsort(-unit_vectors[rows] @ pivots.T, axis=1)[
                :, :prefix_length
            ]
        offsets = np.arange(len(batch) + 1) * prefix_length
        return [*batch.columns, pa.ListArray.from_arrays(offsets, nearest.ravel())]

    schema = "vec_id long, vector array<double>, nearest array<int>"
    return map_arrow_chunks(vectors, rank_pivots, schema, sized_by="vector")


def _to_padded_matrix(lists: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, scaling first to avoid overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return vectors / scale / scaled_norms, (scale * scaled_norms).ravel()


def _farthest_point_sample(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` vectors, each the farthest from those already selected."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(count, len(unit_vectors))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


class InvertedFiles:
    """A posting list per pivot: the rows that rank it, weighted by prefix length minus rank."""

    def __init__(self, nearest: np.ndarray) -> None:
        self._size, self._prefix = nearest.shape
        postings = np.argsort(nearest, axis=None, kind="stable")
        pivots, starts = np.unique(nearest.ravel()[postings], return_index=True)
        rows, ranks = np.divmod(postings, self._prefix)
        weights = (self._prefix - ranks).astype(np.float64)
        self._files = {
            pivot: (rows[start:end], weights[start:end])
            for pivot, (start, end) in zip(
                pivots.tolist(), pairwise([*starts, None]), strict=True
            )
        }

    def footrule(self, nearest: np.ndarray) -> np.ndarray:
        """Return the footrule distance to each row; a missing pivot ranks just past the prefix.

        Since |a - b| = a + b - 2 min(a, b), only pivots present in both rankings need to be read.
        """
        overlap = np.zeros(self._size)
        for rank, pivot in enumerate(nearest.tolist()):
            if pivot in self._files:
                rows, weights = self._files[pivot]
                np.add.at(overlap, rows, np.minimum(weights, self._prefix - rank))
        return self._prefix * (self._prefix + 1) - 2 * overlap


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, rerank_share: float
) -> pa.Table:
    if not (len(shard) and len(query_block)):
        return _HITS_SCHEMA.empty_table()
    all_vectors = pa.concat_arrays(
        [*shard["vector"].chunks, *query_block["vector"].chunks]
    )
    vectors, queries = np.split(_to_padded_matrix(all_vectors), [len(shard)])
    ids = shard["vec_id"].to_numpy()
    norms = _normalize_vectors(vectors)[1]
    inverted_index = InvertedFiles(_to_padded_matrix(shard["nearest"].combine_chunks()))
    # Count duplicate vectors once towards the rerank share, or they could fill the candidate set.
    unique_rows = np.unique(vectors, axis=0, return_index=True)[1]
    num_candidates = min(
        max(math.ceil(rerank_share * len(unique_rows)), 10 * k) + 1, len(unique_rows)
    )

    hits = []
    pivot_rankings = _to_padded_matrix(query_block["nearest"].combine_chunks())
    for query_id, query, nearest in zip(
        query_block["vec_id"].to_numpy(), queries, pivot_rankings, strict=True
    ):
        distance = inverted_index.footrule(nearest)
        # The footrule only reflects direction, while the inner product also scales with the norm.
        approx_scores = (distance[unique_rows].mean() - distance) * norms
        threshold = np.partition(approx_scores[unique_rows], -num_candidates)[
            -num_candidates
        ]
        candidate_rows = np.flatnonzero(
            (approx_scores >= threshold) & (ids != query_id)
        )
        scores = np.einsum("ij,j->i", vectors.take(candidate_rows, axis=0), query)
        top_k = np.lexsort((ids[candidate_rows], -scores))[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[candidate_rows[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)],
        schema=_HITS_SCHEMA,
    )
