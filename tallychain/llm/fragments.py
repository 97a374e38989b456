"""Split texts into short fragments so that identical byte windows get the same partition key.

A window's *anchor* is the minimum hash of its half-length substrings (winnowing; Schleimer,
Wilkerson and Aiken 2003). It depends only on the window's bytes, and adjacent windows usually share
it. A *fragment* is the bytes covered by a run of windows with the same anchor. Hashes are only used
for partitioning, so collisions affect performance but not correctness.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallychain.llm.batches import splitmix64_hash, unflatten_bytes
from tallychain.llm.suffix_sort import WORD_BYTES, as_uint64_words

# Hashing this many windows at a time keeps the intermediate arrays in the CPU cache.
_STRIDE = 2**14


def max_windows_per_fragment(window: int) -> int:
    """Return the per-fragment limit: the number of windows that can share a half-length string."""
    return window - window // 2 + 1


@dataclass(frozen=True)
class Fragments:
    """The deduplicated fragments of a batch of texts.

    Identical fragments are stored at most twice: once for the first document that contains them and
    once for all later documents. ``starts`` and ``held_as`` have one entry per occurrence; the
    other fields have one entry per stored fragment.
    """

    starts: np.ndarray
    held_as: np.ndarray
    anchors: np.ndarray
    addresses: np.ndarray
    owners: np.ndarray
    windows: np.ndarray
    content: np.ndarray

    @classmethod
    def cut(
        cls,
        text: np.ndarray,
        bounds: np.ndarray,
        ids: np.ndarray,
        window: int,
        hot_anchors: np.ndarray,
    ) -> Fragments:
        """Split the documents delimited by ``bounds`` into fragments. ``ids`` must be ascending.

        A fragment's address (partition key) is its anchor. For ``hot_anchors``, which occur in very
        many different contexts, each window becomes its own fragment, keyed by all of its bytes.
        """
        max_windows = max_windows_per_fragment(window)
        text = np.append(text, np.zeros(window + max_windows, np.uint8))
        starts, lengths, anchors = _find_anchor_runs(text, bounds, window)

        is_hot = np.isin(anchors, hot_anchors)
        limit = np.where(is_hot, 1, max_windows)
        counts = -(-lengths // limit)
        run = np.repeat(np.arange(len(starts)), counts)
        offsets = (np.arange(len(run)) - (np.cumsum(counts) - counts)[run]) * limit[run]
        starts = starts[run] + offsets
        windows = np.minimum(lengths[run] - offsets, limit[run])
        content = _pad_strings(text, starts, windows + window - 1, window + max_windows)

        doc_ids = ids[np.searchsorted(bounds, starts, side="right") - 1]
        indices, inverse = _deduplicate_fragments(content, doc_ids)
        anchors = anchors[run[indices]]
        hot_indices = np.flatnonzero(is_hot[run[indices]])
        keys = anchors.copy()
        for offset in _word_offsets(window):
            word = as_uint64_words(text)[starts[indices[hot_indices]] + offset]
            keys[hot_indices] = splitmix64_hash(keys[hot_indices] ^ word)
        return cls(
            starts,
            inverse,
            anchors,
            keys,
            doc_ids[indices],
            windows[indices],
            content[indices, :-1],
        )


def _pad_strings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Pad strings to fixed-width rows with a 1 and then 0s, so distinct strings stay distinct."""
    rows = sliding_window_view(text, width)[starts]
    rows *= np.tri(width, k=-1, dtype=np.uint8).take(lengths, axis=0)
    rows[np.arange(len(rows)), lengths] = 1
    return rows


def _deduplicate_fragments(
    content: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of representative rows and the inverse mapping from each row to them."""
    rows = unflatten_bytes(
        content.ravel(), np.arange(len(content) + 1) * content.shape[1]
    )
    # Arrow assigns dictionary indices in order of first appearance.
    codes = rows.dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    is_later_doc = doc_ids > doc_ids[first_indices][codes]
    return np.unique(2 * codes + is_later_doc, return_index=True, return_inverse=True)[
        1:
    ]


def _find_anchor_runs(
    text: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start, window count and anchor. Windows never cross document boundaries."""
    size = bounds[-1]
    anchors = np.empty(size, np.uint64)
    for start in range(0, size, _STRIDE):
        end = min(start + _STRIDE, size)
        anchors[start:end] = _compute_anchors(text[start : end + window - 1], window)
    is_run_start = np.ones(size + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    is_run_start[bounds] = True
    splits = np.flatnonzero(is_run_start)
    starts = splits[:-1]
    ends = np.minimum(
        splits[1:], bounds[np.searchsorted(bounds, starts, side="right")] - window + 1
    )
    is_valid = starts < ends
    return starts[is_valid], (ends - starts)[is_valid], anchors[starts[is_valid]]


def _compute_anchors(text: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor of every window in the text."""
    half_window = window // 2
    words = as_uint64_words(text).astype(np.uint64)
    hashes = np.zeros(len(text) - half_window + 1, np.uint64)
    for offset in _word_offsets(half_window):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    span = 1
    target_span = max_windows_per_fragment(window)
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _word_offsets(length: int) -> list[int]:
    """Return the start offsets of words that together cover exactly ``length`` bytes."""
    return [min(offset, length - WORD_BYTES) for offset in range(0, length, WORD_BYTES)]
