"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. The rest are sketched and bucketed by
LSH band. Every pair in a bucket ends up either connected or proven dissimilar, without
materializing all of the bucket's pairs:

1. Compare each document with its bucket's leader (lowest id). This links nearly all duplicates.
2. If a bucket still spans several components, compare the documents outside the largest one with
   the rest in tiles of bounded size. A prefilter with no false negatives selects candidate pairs.

Every edge is verified against the full shingle sets of both texts.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallychain.llm import shingles
from tallychain.llm.batches import map_arrow_chunks
from tallychain.llm.components import link_components
from tallychain.llm.documents import doc_id, deduplicate_by_id, text_bytes, version
from tallychain.operators.joins import join_small_lookup, skew_join
from tallychain.operators.ranking import first_per_key
from tallychain.storage.scratch import (
    materialize,
    materialize_large,
    materialize_result,
)

_INITIAL_CANDIDATES_PER_DOC = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with a probability of about (1 - s^band_size)^bands.
    With the default bands that is 6e-5 at 80 percent and 3e-7 at 85.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    tile_side: int = 512

    def allows(self, diff_size: int, total_size: int) -> bool:
        """Check the Jaccard threshold given two sets' symmetric difference and summed sizes."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Each connected component is labelled with its lowest id, and that document is kept. Texts that
    are null or have no words match nothing; long texts are not truncated. The similarity threshold
    is inclusive. Rows are deduplicated by id deterministically, and rows with a null id are
    dropped.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _build_duplicate_groups(docs, config or SimilarityConfig()),
    )


def _build_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    versions = docs.select(doc_id(), version(), text_bytes())
    signatures = materialize_large(
        deduplicate_by_id(_compute_signatures(versions, config))
    )
    unique_signatures = materialize_large(
        first_per_key(signatures, ["digest"], ["doc_id"])
    )

    leader_pairs = _pair_with_bucket_leaders(
        unique_signatures.select("doc_id", explode("buckets").alias("bucket"))
    )
    candidate_ids = leader_pairs.select(
        explode(array("first", "doc_id")).alias("doc_id")
    ).distinct()
    candidate_docs = join_small_lookup(
        versions, materialize(candidate_ids), ["doc_id"], "left_semi"
    )
    texts = materialize_large(deduplicate_by_id(candidate_docs))

    digest_components = unique_signatures.join(
        _find_components(leader_pairs, texts, config), "doc_id", "left"
    ).select("digest", coalesce("component_id", "doc_id").alias("component_id"))
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    members = skew_join(signatures.drop("buckets"), digest_components, ["digest"])
    return members.select("doc_id", "n_shingles", "component_id", is_kept)


def _compute_signatures(versions: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, ``digest`` and ``buckets``; empty sets get per-id digests."""

    def compute_signature(
        document_id: int | None, text: bytes
    ) -> tuple[int, bytes, np.ndarray]:
        words = shingles.words_in(text)
        if not words:
            return 0, str(document_id).encode(), np.empty(0, np.int64)
        hashes = shingles.shingle_hashes(words, config.shingle_words)
        sketch = shingles.similarity_sketch(hashes, config.bands * config.band_size)
        buckets = shingles.band_keys(sketch, config.bands)
        return len(hashes), hashlib.sha256(hashes).digest(), buckets

    def process_batch(batch: pa.RecordBatch) -> list:
        rows = map(
            compute_signature, batch["doc_id"].to_pylist(), batch["text"].to_pylist()
        )
        return [batch["doc_id"], batch["version"], *zip(*rows, strict=True)]

    schema = (
        "doc_id long, version long, n_shingles long, digest binary, buckets array<long>"
    )
    return map_arrow_chunks(versions, process_batch, schema)


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s lowest id (``first``) with every other ``doc_id`` in the bucket."""
    leaders = materialize_large(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("first"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    pairs = skew_join(members, leaders, ["bucket"])
    return materialize_large(pairs.filter(col("doc_id") != col("first")))


def _find_components(
    leader_pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find the same connected components as an all-pairs comparison within each bucket.

    The first pass keeps only each document's top few candidates, since one edge usually makes the
    rest redundant. If any list was truncated, a second pass covers all cross-component candidates.
    """
    compared_pairs = materialize(
        leader_pairs.select("first", "doc_id").toDF("src", "dst").distinct()
    )
    edges = _verify_candidate_pairs(compared_pairs, texts, config)
    components = link_components(edges)
    for max_candidates in (_INITIAL_CANDIDATES_PER_DOC, sys.maxsize):
        tiles = _build_comparison_tiles(leader_pairs, components, texts, config)
        candidates = materialize_large(
            _generate_candidate_pairs(tiles, config, max_candidates)
        )
        num_candidates, num_truncated = candidates.agg(
            count("*"), count_if("has_more")
        ).first()
        if num_candidates:
            new_pairs = materialize(
                candidates.select("src", "dst").subtract(compared_pairs)
            )
            compared_pairs = compared_pairs.union(new_pairs)
            edges = edges.union(_verify_candidate_pairs(new_pairs, texts, config))
            components = link_components(edges)
        if not num_truncated:
            break
    return components


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter materialized ``pairs`` to those whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> list:
        get_shingle_set = lru_cache(2)(
            partial(shingles.shingle_set, size=config.shingle_words)
        )
        match_mask = []
        for text_pair in zip(
            batch["src_text"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            left, right = map(get_shingle_set, text_pair)
            total_size = len(left) + len(right)
            match_mask.append(
                config.allows(total_size - 2 * len(left & right), total_size)
            )
        return batch.select(["src", "dst"]).filter(match_mask).columns

    with_dst_text = pairs.join(texts.toDF("dst", "text"), "dst")
    with_both_texts = skew_join(
        with_dst_text, texts.toDF("src", "src_text"), ["src"], sample_from=pairs
    )
    return materialize_large(
        map_arrow_chunks(with_both_texts, verify_batch, "src long, dst long")
    )


def _build_comparison_tiles(
    leader_pairs: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Split each bucket's remaining comparisons into tiles of bounded size.

    The probe side (``strays``) holds documents outside the bucket's largest component. The
    candidate side (``others``) holds the bucket members to compare them with.
    """
    component = coalesce("component_id", "doc_id").alias("component")
    bucket_members = materialize(
        leader_pairs.join(components, "doc_id", "left").select(
            "bucket", "doc_id", component
        )
    )
    unresolved_buckets = (
        bucket_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil((F.sum("count") - F.max("count")) / config.tile_side).alias("rows"),
            ceil(F.sum("count") / config.tile_side).alias("columns"),
        )
        .filter(col("rows") > 0)
    )
    unresolved_members = materialize(
        skew_join(bucket_members, unresolved_buckets, ["bucket"])
    )
    bitmaps = _compute_shingle_bitmaps(
        texts.join(unresolved_members, "doc_id", "left_semi"), config.shingle_words
    )

    def hash_index(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(count_col))

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("is_stray")
        )

    def all_indices(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    candidate_tiles = transform(
        all_indices("rows"), lambda row: assign_tile(row, hash_index("columns"), False)
    )
    probe_tiles = transform(
        all_indices("columns"),
        lambda column: assign_tile(hash_index("rows"), column, True),
    )
    in_largest_component = col("component") == col("largest")
    tile_assignments = when(in_largest_component, candidate_tiles).otherwise(
        concat(candidate_tiles, probe_tiles)
    )
    member = struct(
        "doc_id",
        "component",
        in_largest_component.alias("is_settled"),
        "size",
        "bitmap",
    )
    return (
        unresolved_members.join(bitmaps, "doc_id")
        .select("bucket", member.alias("member"), inline(tile_assignments))
        .groupBy("bucket", "row", "column")
        .agg(
            collect_list(when(col("is_stray"), col("member"))).alias("strays"),
            collect_list(when(~col("is_stray"), col("member"))).alias("others"),
        )
        .select("strays", "others")
    )


def _compute_shingle_bitmaps(texts: DataFrame, shingle_words: int) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> list:
        word_lists = map(shingles.words_in, batch["text"].to_pylist())
        hash_sets = [
            shingles.shingle_hashes(words, shingle_words) for words in word_lists
        ]
        return [
            batch["doc_id"],
            list(map(len, hash_sets)),
            list(map(shingles.parity_bitmap, hash_sets)),
        ]

    return map_arrow_chunks(
        texts, process_batch, "doc_id long, size long, bitmap binary"
    )


class _TileMember(NamedTuple):
    """A document in a tile, with its bitmap XOR-folded to each size from one byte to full size."""

    doc_id: int
    component: int
    is_settled: bool
    size: int
    bitmaps: list[int]

    @classmethod
    def read(cls, bitmap: bytes, **fields: int) -> _TileMember:
        bitmaps = [int.from_bytes(bitmap, "little")]
        num_bits = 8 * len(bitmap)
        while num_bits > 8:
            num_bits //= 2
            bitmaps.insert(
                0, bitmaps[0] >> num_bits ^ bitmaps[0] & ((1 << num_bits) - 1)
            )
        return cls(bitmaps=bitmaps, **fields)


def _generate_candidate_pairs(
    tiles: DataFrame, config: SimilarityConfig, max_candidates: int
) -> DataFrame:
    """Return each probe's top ``max_candidates`` pairs per tile; ``has_more`` flags truncation."""

    def find_candidates(
        probe: _TileMember, others: list[_TileMember]
    ) -> Iterator[tuple[int, int]]:
        for other_id, component, in_largest_component, size, bitmaps in others:
            if component != probe.component and (
                in_largest_component or other_id < probe.doc_id
            ):
                level = min(len(bitmaps), len(probe.bitmaps)) - 1
                hamming_distance = (bitmaps[level] ^ probe.bitmaps[level]).bit_count()
                min_diff_size = max(hamming_distance, abs(size - probe.size))
                if config.allows(min_diff_size, size + probe.size):
                    yield min_diff_size, other_id

    def process_batch(batch: pa.RecordBatch) -> list:
        rows = []
        for tile in zip(batch["strays"], batch["others"], strict=True):
            probes, others = (
                [_TileMember.read(**row) for row in side.as_py()] for side in tile
            )
            for probe in probes:
                candidates = sorted(find_candidates(probe, others))
                has_more = len(candidates) > max_candidates
                rows += [
                    (other_id, probe.doc_id, has_more)
                    for _, other_id in candidates[:max_candidates]
                ]
        return list(zip(*rows, strict=True)) or [[], [], []]

    return map_arrow_chunks(
        tiles, process_batch, "src long, dst long, has_more boolean", sized_by="others"
    )
