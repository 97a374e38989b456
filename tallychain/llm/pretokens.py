"""Pre-tokenization for a byte-level tokenizer. Merges never cross pre-token boundaries.

A pre-token is a special token, an English contraction, a run of whitespace, or a run of letters,
of numbers or of other characters with at most one leading space.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallychain.llm.batches import flatten_bytes, unflatten_bytes

_LETTER, _NUMBER, _OTHER, _WHITE = range(4)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class PreTokenizer:
    """A pre-tokenizer using run-length encoded character classes and a special token regex."""

    run_kinds: np.ndarray
    run_lengths: np.ndarray
    specials: re.Pattern[str]

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split valid UTF-8 texts into a flat array of pre-tokens and each text's offset in it."""
        data, text_offsets = flatten_bytes(texts)
        joined_text = data.tobytes().decode()
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_starts = np.searchsorted(char_offsets, text_offsets)

        special_spans = [
            match.span()
            for start, end in pairwise(text_starts.tolist())
            for match in self.specials.finditer(joined_text, start, end)
        ]
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[text_starts] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        is_start = _find_pretoken_starts(
            code_points,
            np.repeat(self.run_kinds, self.run_lengths)[code_points],
            hard_boundaries,
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False

        pretoken_offsets = char_offsets[is_start]
        return unflatten_bytes(
            data, pretoken_offsets
        ).dictionary_encode(), np.searchsorted(pretoken_offsets, text_offsets)


def build_pretokenizer(special_tokens: Iterable[str]) -> PreTokenizer:
    longest_first = sorted(special_tokens, key=len, reverse=True)
    return PreTokenizer(
        *_char_class_ranges(),
        re.compile("|".join(map(re.escape, longest_first)) or "(?!)"),
    )


def _find_pretoken_starts(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No pre-token crosses ``hard_boundaries``."""
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITE
    ends_whitespace_run = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_start[:-2] |= ends_whitespace_run
    is_start[1:-1] &= ~(ends_whitespace_run & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


@cache
def _char_class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class ``tokenizers`` assigns to each code point, run-length encoded.

    Java, Python and ``tokenizers`` use different Unicode versions, so probe the library directly.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    char_classes = np.full(_CODE_POINTS, _WHITE, np.uint8)
    for base in range(0, _CODE_POINTS, len(_SURROGATES)):
        if base in _SURROGATES:
            continue
        chunk = "".join(map(chr, range(base, base + len(_SURROGATES))))
        for _, (start, end) in pre_tokenize(chunk):
            for char_class, example in examples.items():
                if len(pre_tokenize(example + chunk[end - 1])) == 1:
                    char_classes[base + start : base + end] = char_class
    char_classes[ord(" ")] = _WHITE
    run_starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    return char_classes[run_starts], np.diff(run_starts, append=_CODE_POINTS)
