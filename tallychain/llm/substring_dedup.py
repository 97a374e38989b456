"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

A full suffix array is many times the size of the corpus. However, only suffixes that share their
first ``min_bytes`` (their *window*) need comparing, so the array is built in independent blocks:

1. Documents are hash-partitioned into chunks, and each chunk emits the anchors of its fragments
   (see :mod:`fragments`). A fragment with a unique anchor cannot contain a duplicate.
2. The remaining fragments are shuffled into blocks by anchor. Each block sorts their suffixes one
   bucket at a time (see :mod:`suffix_sort`) and marks those that match an earlier document's.
3. The marks are shuffled back to the chunks, which remove the marked spans from their texts.

A chunk emits a fragment at most twice, so even a passage that occurs in a third of all documents
does not cause a skewed block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tallychain.llm import parcels
from tallychain.llm.batches import flatten_bytes, unflatten_bytes
from tallychain.llm.documents import doc_id, text_bytes
from tallychain.llm.fragments import Fragments, max_windows_per_fragment
from tallychain.llm.suffix_sort import WORD_BYTES, sorted_buckets
from tallychain.storage.scratch import materialize_large

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)
_OCCURRENCE_DTYPE = np.dtype([("anchor", "u8"), ("chunk", "u4"), ("fragments", "u4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("is_hot", "?")])
_ROW_BYTES = 32


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    task_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets with exclusive
    ends, the ``kept`` bytes, and the passthrough columns in ``carry``, whose names must not collide
    with these. With ``whole_characters``, a character is removed if any of its bytes is, so that
    ``kept`` remains valid UTF-8.

    Earlier means a smaller ``doc_id``, with nulls last. Each input row produces one output row, and
    rows with the same id are not deduplicated against each other. Nothing is removed from null,
    empty or short texts. A task holds about ``task_bytes`` of text at a time, or one entire
    document if that is larger. Increase it for a large corpus, since larger chunks shuffle fewer,
    larger batches. ``docs`` is read four times and must return the same rows each time.
    """
    if min_bytes < 2 * WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * WORD_BYTES}")
    passthrough_cols = [struct(*carry).alias("carried")] if carry else []
    texts = docs.select(doc_id(), text_bytes(), *passthrough_cols)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism

    def estimate_task_count(sizes: DataFrame) -> int:
        return max(
            (sizes.groupBy().sum().first()[0] or 0) // task_bytes + 1, parallelism
        )

    n_chunks = estimate_task_count(texts.select(octet_length("text") + _ROW_BYTES))
    job = _SubstringDedupJob(min_bytes, whole_characters, n_chunks, task_bytes)
    routed = texts.withColumn("route", pmod(xxhash64("doc_id", "text"), lit(n_chunks)))
    chunked = routed.drop("carried").groupBy("route")

    shared_anchors = materialize_large(
        chunked.applyInArrow(lambda chunk: job.report_anchors(chunk), parcels.SCHEMA)
        .groupBy("route")
        .applyInArrow(lambda occurrences: job.find_shared(occurrences), parcels.SCHEMA)
    )
    n_blocks = estimate_task_count(
        shared_anchors.select(col("weight") * job.fragment.itemsize)
    )
    marks = materialize_large(
        chunked.cogroup(shared_anchors.groupBy("route"))
        .applyInArrow(
            lambda chunk, packed: job.send_shared(chunk, packed, n_blocks),
            parcels.SCHEMA,
        )
        .groupBy("route")
        .applyInArrow(lambda block: job.mark_repeats(block), parcels.SCHEMA)
    )

    anchors_and_marks = shared_anchors.withColumn("is_mark", lit(False)).union(
        marks.select("*", lit(True))
    )
    schema = StructType([*StructType.fromDDL(_RESULT_SCHEMA), *texts.schema[2:]])
    deduped = (
        routed.groupBy("route")
        .cogroup(anchors_and_marks.groupBy("route"))
        .applyInArrow(lambda chunk, packed: job.cut_texts(chunk, packed), schema)
    )
    return deduped.select(
        "*", *(col("carried")[name].alias(name) for name in carry)
    ).drop("carried")


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The executor-side steps of one deduplication run, in execution order."""

    window: int
    whole_characters: bool
    chunks: int
    task_bytes: int

    @property
    def fragment(self) -> np.dtype:
        content = (
            "content",
            "u1",
            (self.window + max_windows_per_fragment(self.window) - 1,),
        )
        return np.dtype(
            [
                ("chunk", "u4"),
                ("number", "u4"),
                ("owner", "i8"),
                ("windows", "u4"),
                content,
            ]
        )

    @property
    def mark(self) -> np.dtype:
        return np.dtype(
            [
                ("number", "u4"),
                ("is_repeat", "?", (max_windows_per_fragment(self.window),)),
            ]
        )

    def report_anchors(self, chunk: pa.Table) -> pa.Table:
        fragments = self._fragments(
            _sort_chunk(chunk), np.empty(0, _SHARED_ANCHOR_DTYPE)
        )
        anchors, counts = np.unique(fragments.anchors, return_counts=True)
        chunk_ids = np.full(len(anchors), chunk["route"][0].as_py())
        occurrences = np.rec.fromarrays(
            [anchors, chunk_ids, counts], dtype=_OCCURRENCE_DTYPE
        )
        return parcels.pack(occurrences, anchors % self.chunks)

    def find_shared(self, packed: pa.Table) -> pa.Table:
        occurrences = parcels.unpack(packed, _OCCURRENCE_DTYPE)
        _, anchor_idx = np.unique(occurrences["anchor"], return_inverse=True)
        totals = np.bincount(anchor_idx, occurrences["fragments"])[anchor_idx]
        occurrences = occurrences[totals > 1]
        totals = totals[totals > 1]
        # Splitting a hot anchor cannot reduce it below two fragments per chunk.
        is_hot = totals > max(
            self.task_bytes // self.fragment.itemsize, 4 * self.chunks
        )
        shared = np.rec.fromarrays(
            [occurrences["anchor"], is_hot], dtype=_SHARED_ANCHOR_DTYPE
        )
        weights = occurrences["fragments"] * np.where(
            is_hot, max_windows_per_fragment(self.window), 1
        )
        return parcels.pack(shared, occurrences["chunk"], weights=weights)

    def send_shared(self, chunk: pa.Table, packed: pa.Table, n_blocks: int) -> pa.Table:
        shared = parcels.unpack(packed, _SHARED_ANCHOR_DTYPE)
        fragments = self._fragments(_sort_chunk(chunk), shared)
        is_shared = pc.is_in(fragments.anchors, pa.array(shared["anchor"]))
        indices = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
        records = np.zeros(len(indices), self.fragment)
        records["chunk"], records["number"] = chunk["route"][0].as_py(), indices
        records["owner"], records["windows"] = (
            fragments.owners[indices],
            fragments.windows[indices],
        )
        records["content"] = fragments.content[indices]
        return parcels.pack(records, fragments.addresses[indices] % n_blocks)

    def mark_repeats(self, block: pa.Table) -> pa.Table:
        fragments = parcels.unpack(block, self.fragment)
        width = fragments["content"].shape[1]
        max_windows = max_windows_per_fragment(self.window)
        fragment_doc_ids = fragments["owner"].copy()
        starts = np.flatnonzero(np.arange(width) < fragments["windows"][:, None])
        is_duplicate = np.zeros(len(fragments) * width, bool)
        for suffixes, is_group_start in sorted_buckets(
            fragments["content"].ravel(), starts, self.window
        ):
            doc_ids = fragment_doc_ids[suffixes // width]
            min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
            is_duplicate[suffixes[doc_ids > min_ids]] = True

        marks = np.zeros(len(fragments), self.mark)
        marks["number"] = fragments["number"]
        marks["is_repeat"] = is_duplicate.reshape(-1, width)[:, :max_windows]
        has_duplicate = marks["is_repeat"].any(axis=1)
        return parcels.pack(marks[has_duplicate], fragments["chunk"][has_duplicate])

    def cut_texts(self, chunk: pa.Table, packed: pa.Table) -> pa.Table:
        chunk = _sort_chunk(chunk)
        shared = parcels.unpack(
            packed.filter(pc.invert(packed["is_mark"])), _SHARED_ANCHOR_DTYPE
        )
        marks = parcels.unpack(packed.filter(packed["is_mark"]), self.mark)
        fragments = self._fragments(chunk, shared)
        is_duplicate = np.zeros(
            (len(fragments.owners), max_windows_per_fragment(self.window)), bool
        )
        is_duplicate[marks["number"]] = marks["is_repeat"]
        occurrence_idx, window_offsets = np.nonzero(is_duplicate[fragments.held_as])

        text, offsets = flatten_bytes(chunk["text"].combine_chunks())
        starts = fragments.starts[occurrence_idx] + window_offsets
        ends = starts + self.window
        if self.whole_characters:
            is_char_start = np.append((text & 0xC0) != 0x80, True)
            is_char_start[offsets] = True
            char_starts = np.flatnonzero(is_char_start)
            starts = char_starts[np.searchsorted(char_starts, starts, side="right") - 1]
            ends = char_starts[np.searchsorted(char_starts, ends)]
        spans, deduped = _remove_spans(text, offsets, starts, ends)
        result = {"n_bytes": np.diff(offsets), "spans": spans, "kept": deduped}
        passthrough_cols = set(chunk.column_names) - {"text", "route"}
        return pa.table(result | {name: chunk[name] for name in passthrough_cols})

    def _fragments(self, chunk: pa.Table, shared: np.ndarray) -> Fragments:
        text, offsets = flatten_bytes(chunk["text"].combine_chunks())
        ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return Fragments.cut(
            text, offsets, ids, self.window, shared["anchor"][shared["is_hot"]]
        )


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk so that every step numbers its fragments identically, whatever the row order."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _remove_spans(
    text: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Merge sorted byte ranges and return each document's maximal spans and remaining bytes."""
    row = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (starts[1:] > ends[:-1]) | (row[1:] != row[:-1])
    row = row[is_span_start[:-1]]
    starts = starts[is_span_start[:-1]]
    ends = ends[is_span_start[1:]]

    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row], ends - offsets[row]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(text)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_before = np.append(0, np.cumsum(ends - starts))[span_offsets]
    deduped = unflatten_bytes(text[keep_mask], offsets - removed_before)
    return pa.ListArray.from_arrays(span_offsets, spans), deduped.cast(pa.binary())
