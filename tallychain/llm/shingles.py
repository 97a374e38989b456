"""Word shingling and compact sketches of shingle sets.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the
shingle size yields one shingle of all its words, and a text without words yields none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from tallychain.llm.batches import splitmix64_hash

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
_FRACTION_BITS = 48
# Filling t bins takes about t ln t placements, so one batch with this many per bin usually suffices.
_PLACEMENTS_PER_BIN = 7
_BITS_PER_SHINGLE = 4


def words_in(text: bytes) -> list[bytes]:
    return text.lower().split()


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``text`` as tuples of words."""
    words = words_in(text)
    return set(
        zip(*(words[shift:] for shift in range(min(size, len(words)))), strict=False)
    )


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order. ``words`` must be non-empty."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - size + 1, 1)
    hashes = word_hashes[:n_shingles]
    for shift in range(1, min(size, len(words))):
        hashes = hashes * _GOLDEN_GAMMA + word_hashes[shift : shift + n_shingles]
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def similarity_sketch(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the fast similarity sketch of a non-empty set (Dahlgaard, Knudsen and Thorup 2017).

    Pass i hashes every element to a bin and to a value between i and i + 1, and each bin keeps its
    minimum. After ``n_bins`` such passes, each further pass assigns all elements to one bin in
    turn, which guarantees that every bin fills. Later passes cannot change a filled bin, so the
    loop exits once no bin is empty: after one pass for a large set. Two sketches match in a bin
    with probability equal to the sets' Jaccard similarity, and the number of matching bins obeys
    Chernoff bounds.
    """
    sketch = np.full(n_bins, _EMPTY_BIN, np.uint64)
    batch_size = _PLACEMENTS_PER_BIN * n_bins // len(hashes) + 1
    for start in range(0, 2 * n_bins, batch_size):
        passes = np.arange(start, min(start + batch_size, 2 * n_bins), dtype=np.uint64)[
            :, None
        ]
        rehashed = splitmix64_hash(hashes + passes * _GOLDEN_GAMMA)
        bin_ids = np.where(
            passes < n_bins, (rehashed & 0xFFFFFFFF) * n_bins >> 32, passes - n_bins
        )
        values = passes << _FRACTION_BITS | rehashed >> (64 - _FRACTION_BITS)
        np.minimum.at(sketch, bin_ids.view(np.int64).ravel(), values.ravel())
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per band. Values are bin-specific hashes, so sums distinguish bands."""
    return sketch.reshape(bands, -1).sum(axis=1).view(np.int64)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each element toggles one bit (Sandes, Teodoro and Melo 2020).

    The Hamming distance between two bitmaps is at most the size of their sets' symmetric
    difference. The length is a power of two, and XORing a bitmap's halves gives the bitmap of half
    the length.
    """
    n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length())
    flip_counts = np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1, bitorder="little").tobytes()
