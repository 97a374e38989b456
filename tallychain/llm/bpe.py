"""Encode text to token ids and decode it, matching the output of the ``tokenizers`` library.

There is no shuffle, and each input row yields one output row, so null and duplicate ids pass
through. Null or empty text has no tokens. Text is never truncated. Invalid UTF-8 is replaced with
U+FFFD. A special token's string encodes to its id, and no tokens are added automatically.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8

from tallychain.llm.batches import map_arrow_chunks, unflatten_bytes
from tallychain.llm.documents import doc_id, text_or_empty
from tallychain.llm.tokenizer import ByteBpe


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with the text coerced to non-null, valid UTF-8."""
    return docs.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids``."""
    return map_arrow_chunks(
        sanitize_texts(docs),
        lambda chunk: [chunk["doc_id"], _encode_batch(tokenizer, chunk["text"])],
        "doc_id long, token_ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Null arrays count as empty. Null and unknown ids are skipped; partial characters become U+FFFD.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids")
    return map_arrow_chunks(
        encoded_df.select(doc_id(), ids),
        lambda chunk: [chunk["doc_id"], _decode_batch(tokenizer, chunk["token_ids"])],
        "doc_id long, text string",
        sized_by="token_ids",
    )


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Encode and decode in one pass: ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers, the format training loaders read.
    """

    def encode_and_decode(chunk: pa.RecordBatch) -> list:
        ids = _encode_batch(tokenizer, chunk["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        packed_ids = unflatten_bytes(ids.values.to_numpy().astype("<u4"), 4 * offsets)
        return [
            chunk["doc_id"],
            np.diff(offsets),
            packed_ids,
            _decode_batch(tokenizer, ids),
        ]

    schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
    return map_arrow_chunks(sanitize_texts(docs), encode_and_decode, schema)


def _encode_batch(tokenizer: ByteBpe, texts: pa.Array) -> pa.ListArray:
    """Apply BPE merges once per distinct pre-token and copy its ids to every occurrence."""
    pre_tokens, text_starts = tokenizer.splitter.split(texts)
    word_indices, groups = zip(*tokenizer.merge(pre_tokens.dictionary), strict=True)
    counts = np.repeat(
        [group.shape[1] for group in groups], [len(group) for group in groups]
    )
    merged = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)),
        np.concatenate([group.ravel() for group in groups]),
    )
    ordered = merged.take(
        np.argsort(np.concatenate(word_indices))[pre_tokens.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(ordered.offsets.take(text_starts), ordered.values)


def _decode_batch(tokenizer: ByteBpe, ids: pa.ListArray) -> list[str]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokenizer.pieces))
    )
    offsets = ids.offsets.to_numpy()
    pieces = pa.ListArray.from_arrays(
        offsets - offsets[0], tokenizer.pieces.take(valid_ids).fill_null(b"")
    )
    return [
        text.decode(errors="replace")
        for text in pc.binary_join(pieces, b"").to_pylist()
    ]
