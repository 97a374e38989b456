"""Test token encoding, decoding and counting against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallychain.llm import bpe, queries
from tallychain.llm.token_counts import count_tokens
from tallychain.llm.tokenizer import SHORT_WORD_BYTES, load_tokenizer
from tests.llm.support import make_documents, generate_text, read_sample_rows, table
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

# Synthetic texts that cover edge cases in pre-tokenization and BPE merges.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's 'tis they'RE we'll''ve x'd'm  's\n'll '"),
    (4, "s  two   spaces \n\n\tand  \x1c\x85 trailing  "),
    (5, "<|endoftext|> a  <|endoftext|><|endoftext|>'s <|endoftext"),
    (
        6,
        "naïve 日本語のテキスト 😀👩‍👩‍👧 ½ Ⅷ ٣٤ é \0 \U00011f04\U00016d43\U000323b0x",
    ),
    (
        7,
        "a" * 20_001
        + " "
        + "=-" * 900
        + " " * 700
        + generate_text(7, 500).replace(" ", ""),
    ),
    (8, " ".join("b" * (SHORT_WORD_BYTES + delta) for delta in (0, -2, -1, 0, 1))),
    (9, generate_text(9, 450_000)),
    (10, "said twice"),
    (10, "said twice"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(queries.TOKENIZER_FILE)


def encode_text(library, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def assert_same_pre_tokens(tokenizer, library, texts: list[str]) -> None:
    pre_tokens, offsets = tokenizer.splitter.split(pa.array(texts))
    actual = pre_tokens.to_pylist()
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        expected = library.pre_tokenizer.pre_tokenize_str(text)
        assert actual[start:end] == [
            text[char_start:char_end].encode() for _, (char_start, char_end) in expected
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.text(" \n 'strevmld1é.") | st.text(), min_size=1, max_size=6))
def test_pre_tokenization_matches_reference(tokenizer, library, texts):
    assert_same_pre_tokens(tokenizer, library, texts)


def test_pre_tokenizes_low_code_points_next_to_each_character_class(tokenizer, library):
    texts = [f"a{c}1{c}!{c}\n{c} {c}" for c in map(chr, range(0x3100))]
    assert_same_pre_tokens(tokenizer, library, texts)


def test_edge_cases_encode_without_shuffle_and_round_trip(spark, tokenizer, library):
    encoded_df = bpe.encode(make_documents(spark, EDGE_CASE_ROWS), tokenizer)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, encode_text(library, text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    decoded_rows = bpe.decode(encoded_df, tokenizer).collect()
    assert_same_rows(
        decoded_rows, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_decode_handles_truncated_characters_and_unknown_ids(spark, tokenizer, library):
    token_ids = [*encode_text(library, "日本😀")[1:-1], 99_999, 50_256]
    rows = [(1, token_ids), (2, None), (3, [None, -1, 64])]
    encoded_df = table(spark, rows, "doc_id long, token_ids array<int>")
    expected = [
        (1, library.decode(token_ids, skip_special_tokens=False)),
        (2, ""),
        (3, "a"),
    ]
    assert collect_sorted_rows(bpe.decode(encoded_df, tokenizer)) == expected


def test_encode_replaces_invalid_utf8(spark, tokenizer, library):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_sorted_rows(bpe.encode(invalid_df, tokenizer)) == [
        (1, encode_text(library, "a�b"))
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000, 2**26])
def test_token_counts_are_independent_of_broadcast_size(
    cluster, tokenizer, library, broadcast_bytes
):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 9] + [
        (9, generate_text(9, 30_000))
    ]
    byte_counts, token_counts = Counter(), Counter()
    for doc_id, text in rows:
        byte_counts[doc_id] += len((text or "").encode())
        token_counts[doc_id] += len(encode_text(library, text))
    actual = count_tokens(
        make_documents(cluster, rows), tokenizer, broadcast_bytes
    ).collect()
    assert_same_rows(
        actual,
        [(doc_id, byte_counts[doc_id], token_counts[doc_id]) for doc_id in byte_counts],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tokenizer, rows):
    docs_df = make_documents(spark, rows)
    assert collect_sorted_rows(count_tokens(docs_df, tokenizer)) == [(1, 0, 0)] * len(
        rows
    )
    assert collect_sorted_rows(bpe.round_trip(docs_df, tokenizer)) == [
        (1, 0, b"", "")
    ] * len(rows)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")


def test_sample_corpus_matches_reference(spark, sample, library):
    expected_digests, expected_counts = [], []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids = encode_text(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded
        expected_digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_counts.append((doc_id, len(decoded), len(ids), len(ids) > 512))
    assert_same_rows(
        queries.token_round_trip(spark, str(sample)).collect(), expected_digests
    )
    assert_same_rows(
        queries.token_counts(spark, str(sample)).collect(), expected_counts
    )
