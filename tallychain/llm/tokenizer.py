"""Load a byte-level BPE vocabulary and apply its merges to words."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallychain.llm.batches import flatten_bytes
from tallychain.llm.pretokens import PreTokenizer, build_pretokenizer

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 128
_NO_MERGE = np.iinfo(np.int32).max

# Words with the same token count: their input indices, and their token ids with one row per word.
MergeResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ByteBpe:
    """BPE lookup tables, serialized with the tasks. Their size is fixed by the tokenizer file."""

    splitter: PreTokenizer
    pieces: pa.Array
    special_ids: np.ndarray
    byte_ids: np.ndarray
    pairs_by_rank: pd.Index
    merged_by_rank: np.ndarray

    def merge(self, words: pa.Array) -> Iterator[MergeResult]:
        """Yield the indices and token ids of all non-empty words, in no particular order."""
        data, offsets = flatten_bytes(words)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        special_tokens = self.pieces.take(self.special_ids).cast(words.type)
        matches = pc.index_in(words, special_tokens).fill_null(-1).to_numpy()
        special_rows = np.flatnonzero(matches >= 0)
        yield special_rows, self.special_ids[matches[special_rows], None]

        lengths[special_rows] = 0
        yield from self._merge_short(ids, offsets, lengths)
        for idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            yield idx[None], self._merge_long(ids[offsets[idx] : offsets[idx + 1]])[
                None
            ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs_by_rank.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).reshape(left.shape)

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[MergeResult]:
        """Merge short words using contiguous arrays of tokens and pair ranks, one row per word.

        Each iteration merges the lowest-ranked pair in every row and updates the ranks on both
        sides. The rows are then one token shorter, and words of that length are added to the batch.
        """
        max_length = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        word_indices = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = ids[starts[new_indices, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), pos]
            can_merge = min_ranks != _NO_MERGE
            yield word_indices[~can_merge], tokens[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != pos[:, None] + 1)
            word_indices = word_indices[can_merge]
            pos = pos[can_merge]
            rows = np.arange(len(word_indices))
            shape = (len(word_indices), width - 1)
            tokens = tokens[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            tokens[rows, pos], ranks[rows, pos] = (
                self.merged_by_rank[min_ranks[can_merge]],
                _NO_MERGE,
            )
            for boundary in (pos - 1, pos):
                in_bounds = (boundary >= 0) & (boundary < width - 2)
                row, left = rows[in_bounds], boundary[in_bounds]
                ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long word in O(n log n) time, in the same order as :meth:`_merge_short`."""
        tokens, end = ids.tolist(), len(ids)
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self.merged_by_rank[rank]), -1
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair, ranks[left] = (
                        tokens[left] << 32 | tokens[next_pos[left]],
                        _NO_MERGE,
                    )
                    if pair in self.pairs_by_rank:
                        ranks[left] = self.pairs_by_rank.get_loc(pair)
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([token for token in tokens if token >= 0], np.int32)


def load_tokenizer(filename: str, directory: str | None = None) -> ByteBpe:
    """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    spec = json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
    )
    _check_supported(spec)
    vocabulary = spec["model"]["vocab"]
    alphabet = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    special_tokens = {token["id"]: token["content"] for token in spec["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, subword))
        for subword, token_id in vocabulary.items()
        if token_id not in special_tokens
    } | {token_id: content.encode() for token_id, content in special_tokens.items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]
    return ByteBpe(
        build_pretokenizer(special_tokens.values()),
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        np.array(list(special_tokens), np.int32),
        np.array([vocabulary[char] for char in alphabet], np.int32),
        pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        ),
        np.array([vocabulary[left + right] for left, right in merges], np.int32),
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
