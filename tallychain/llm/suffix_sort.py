"""Depth-limited blockwise suffix sorting with a difference cover (Kärkkäinen 2007).

The sample suffixes, those at the residues of the cover, are ranked first. For any two suffixes,
some offset smaller than the period moves both to a sample, so two rank lookups determine their
order regardless of the length of their common prefix. The suffix array can then be built one bucket
at a time and never has to be fully in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_BYTES = 8
# Every residue modulo the period is the difference of two residues of the cover.
PERIOD, COVER = 7, (0, 1, 3)

_IS_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_SLOT = np.cumsum(_IS_SAMPLED) - 1
_REACHES_SAMPLE = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of residues, the smallest offset that moves both to a sampled position.
_OFFSET_TO_SAMPLE = (_REACHES_SAMPLE[:, None] & _REACHES_SAMPLE[None, :]).argmax(axis=2)
_SPLITTER_SPACING = 64


def as_uint64_words(text: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as an order-preserving uint64."""
    return np.ndarray(len(text) - WORD_BYTES + 1, ">u8", text, strides=(1,))


def sorted_buckets(
    text: np.ndarray, starts: np.ndarray, depth: int, bucket_size: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield buckets of the suffixes at ``starts``, sorted by their first ``depth`` bytes.

    Each bucket is paired with a mask of the suffixes that differ from their predecessor within that
    depth. Equal suffixes share a bucket. Every suffix must have at least ``depth`` bytes, and
    ``depth`` must be at least 14.
    """
    # Random access is much faster on an aligned, native-endian copy than on the view.
    words = as_uint64_words(text).astype(np.uint64)
    ranks = _sample_ranks(words, starts, depth - PERIOD + 1)
    stride = max(1, bucket_size // _SPLITTER_SPACING)
    splitters = np.unique(np.sort(words[starts[::_SPLITTER_SPACING]])[stride::stride])
    bucket_ids = np.searchsorted(splitters, words[starts]).astype(np.int32)
    for bucket in np.flatnonzero(np.bincount(bucket_ids)):
        suffixes, is_group_start = _sort_by_first_word(
            starts.compress(bucket_ids == bucket), words
        )
        _resolve_ties(
            suffixes, is_group_start, ranks, last_words=words[depth - WORD_BYTES :]
        )
        yield suffixes, is_group_start


def _sample_ranks(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank the samples within a period of a start by ``depth`` bytes, indexed by sample slot."""
    is_needed = np.zeros(len(words), bool)
    for step in range(PERIOD):
        is_needed[starts + step] = True
    samples = np.flatnonzero(
        is_needed & np.tile(_IS_SAMPLED, len(words) // PERIOD + 1)[: len(words)]
    )
    samples, is_group_start = _sort_by_first_word(samples, words)
    for offset in range(WORD_BYTES, depth, WORD_BYTES):
        _refine_groups(
            samples,
            is_group_start,
            words.take(samples + min(offset, depth - WORD_BYTES)),
        )
    ranks = np.zeros((len(words) // PERIOD + 1) * len(COVER), np.int32)
    ranks[_sample_slots(samples)] = np.cumsum(is_group_start)
    return ranks


def _sample_slots(samples: np.ndarray) -> np.ndarray:
    return samples // PERIOD * len(COVER) + _SLOT.take(_residues(samples))


def _residues(offsets: np.ndarray) -> np.ndarray:
    """Compute ``offsets % PERIOD`` via division by a constant, several times faster in NumPy."""
    return offsets - offsets // PERIOD * PERIOD


def _sort_by_first_word(
    suffixes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by first word, and a mask of where each group of ties starts."""
    keys = words.take(suffixes)
    order = np.argsort(keys)
    keys = keys.take(order)
    return suffixes.take(order), np.append(True, keys[1:] != keys[:-1])


def _resolve_ties(
    suffixes: np.ndarray,
    is_group_start: np.ndarray,
    ranks: np.ndarray,
    last_words: np.ndarray,
) -> None:
    """Sort each group of suffixes with the same first word in place, using three-way quicksort.

    The first word covers the bytes before the samples, and the last word covers the trailing bytes
    that the sample ranks do not.
    """
    tied = np.flatnonzero(~_is_singleton(is_group_start))
    while len(tied):
        members = suffixes[tied]
        is_first = is_group_start[tied]
        group_starts = np.flatnonzero(is_first)
        sizes = np.diff(group_starts, append=len(members))
        group_pivots = members[group_starts + sizes // 2]
        pivots = np.repeat(group_pivots, sizes)
        step = _OFFSET_TO_SAMPLE.take(_residues(members) * PERIOD + _residues(pivots))
        cmp = np.sign(
            ranks.take(_sample_slots(members + step))
            - ranks.take(_sample_slots(pivots + step))
        )
        keys = last_words.take(members)
        pivot_keys = np.repeat(last_words.take(group_pivots), sizes)
        cmp = np.where(
            cmp == 0, (keys > pivot_keys).astype(np.int8) - (keys < pivot_keys), cmp
        )
        _refine_groups(members, is_first, cmp)
        suffixes[tied], is_group_start[tied] = members, is_first
        tied = tied[(cmp != 0) & ~_is_singleton(is_first)]


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)


def _refine_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group by key and split it where the key changes. Mutates all three arrays."""
    group_ids = np.cumsum(is_group_start)
    is_mixed = np.zeros(group_ids[-1] + 1, bool)
    is_mixed[group_ids[1:].compress((keys[1:] != keys[:-1]) & ~is_group_start[1:])] = (
        True
    )
    mixed_idx = np.flatnonzero(is_mixed.take(group_ids))
    by_key = mixed_idx.take(np.argsort(keys.take(mixed_idx)))
    # Sorting packed (group id, position in key order) integers is far cheaper than a stable argsort.
    positions = (
        np.sort(group_ids.take(by_key) << 32 | np.arange(len(mixed_idx))) & 0xFFFFFFFF
    )
    order = by_key.take(positions)
    suffixes[mixed_idx], keys[mixed_idx] = suffixes.take(order), keys.take(order)
    is_group_start[1:] |= keys[1:] != keys[:-1]
