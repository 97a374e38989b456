"""Test suffix sorting against Python's sort and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallychain.llm import queries
from tallychain.llm.fragments import Fragments
from tallychain.llm.substring_dedup import remove_duplicate_substrings
from tallychain.llm.suffix_sort import COVER, PERIOD, sorted_buckets
from tests.llm.support import make_documents, generate_text, read_sample_rows
from tests.support import assert_same_rows, simulate_executor_loss, collect_sorted_rows


def brute_force_substring_dedup(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return the expected ``(doc_id, n_bytes, spans, kept)`` per row by checking every window."""
    docs = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen: dict[bytes, float] = {}
    result = []
    for sort_key, doc_id, text in sorted(docs, key=lambda row: row[0]):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen.setdefault(text[start : start + window], sort_key) < sort_key:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append((doc_id, len(text), spans, deduplicated))
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 50, **options
) -> None:
    result = remove_duplicate_substrings(
        make_documents(spark, rows), window, **options
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(kept))
        for doc_id, n_bytes, spans, kept in result
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window))


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 23, b"abcabcabcab"]),
        max_size=150,
    ),
    st.integers(14, 60),
)
def test_concatenated_buckets_form_suffix_array(chunks, depth):
    text = b"".join(chunks) + b"a" * depth
    starts = np.arange(len(text) - depth + 1)
    buckets = sorted_buckets(
        np.frombuffer(text, np.uint8), starts, depth, bucket_size=100
    )
    suffix_array, is_group_start = map(np.concatenate, zip(*buckets, strict=True))
    windows = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and windows == sorted(windows)
    assert list(is_group_start) == [
        a != b for a, b in zip(windows, [None, *windows], strict=False)
    ]


def test_edge_cases_match_brute_force(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 40_000)
    assert_matches_brute_force(
        spark,
        [
            (-5, f"first {passage} last"),
            (1, None),
            (2, ""),
            (3, "X" + passage[:49] + "Y"),
            (4, "X" + passage[7:57] + "Y"),
            (5, passage[:30]),
            (6, passage[30:60]),
            (7, long_text),
            (7, long_text),
            (7, long_text[500:900]),
            (
                8,
                long_text[1000:1100] + long_text[9000:9100] + " own " + long_text[-50:],
            ),
            (9, generate_text("twice", 30) * 2),
            (10, "a" * 5000),
            (11, "a" * 51 + "\0" * 60),
            (12, "\0" * 49),
            (13, "é\0" + "\0" * 70 + "日本語" * 30),
            (None, passage + generate_text("unnamed", 30)),
            (None, generate_text("unnamed", 30)),
        ],
    )


@pytest.mark.parametrize("window", [16, 50, 101])
def test_deduplicates_frequent_substring_across_chunks_and_blocks(cluster, window):
    rng = random.Random(window)
    common_text = generate_text("common", 25)
    passages = [generate_text(seed, 22) for seed in range(60)]
    rows = [
        (
            doc_id,
            f"{generate_text(('own', doc_id), 3)} {common_text} {doc_id} {rng.choice(passages)[rng.randint(0, 40):]}",
        )
        for doc_id in range(400)
    ]
    assert_matches_brute_force(
        cluster,
        rows + [(1000 + i, rows[7][1]) for i in range(200)],
        window,
        task_bytes=9000,
    )


def test_fragments_redistribute_hot_anchors_and_cap_copies_at_two():
    texts = [
        f"{generate_text(n, 9)} one common phrase of some forty bytes {n:050}"
        for n in range(300)
    ]

    def build_fragments(texts: list[str], hot_anchors: list[int]) -> Fragments:
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        return Fragments.cut(
            data, offsets, np.arange(len(texts)), 50, np.array(hot_anchors, np.uint64)
        )

    anchors, counts = np.unique(
        build_fragments(texts, []).addresses, return_counts=True
    )
    rebalanced = build_fragments(texts, anchors[counts > 10].tolist())
    assert (
        counts.max() > 100
        and np.unique(rebalanced.addresses, return_counts=True)[1].max() <= 10
    )
    assert len(build_fragments(texts[:1] * 300, []).owners) == 2 * len(
        build_fragments(texts[:1], []).owners
    )


def test_respects_character_boundaries_and_preserves_passthrough_columns(spark):
    shared_text = generate_text("shared", 20)
    docs_df = make_documents(
        spark, [(1, f"ā{shared_text}é", "en"), (2, f"<ȁ{shared_text}è>", None)]
    )
    deduplicated_df = remove_duplicate_substrings(
        docs_df, whole_characters=True, carry=["lang", "route"]
    )
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 2"), "kept", "lang", "route"
    ) == [(b"<>", None, "clash")]


def test_result_is_unchanged_after_executor_loss(cluster):
    deduplicated_df = remove_duplicate_substrings(
        make_documents(
            cluster, [(doc_id, generate_text(doc_id % 7, 30)) for doc_id in range(40)]
        )
    )
    expected = deduplicated_df.collect()
    simulate_executor_loss(cluster)
    assert_same_rows(deduplicated_df.collect(), expected)


def test_accepts_empty_input_and_rejects_short_window(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 16"):
        remove_duplicate_substrings(make_documents(spark, []), min_bytes=15)


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept in brute_force_substring_dedup(rows)
    ]
    assert_same_rows(queries.repeated_passages(spark, str(sample)).collect(), expected)
