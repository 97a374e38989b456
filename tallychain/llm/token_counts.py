"""Count tokens per document without materializing token ids.

A pre-token splits into the same subwords regardless of context, so its subwords are counted once
for the whole corpus. A document's token count is the sum of frequency times subword count over its
distinct pre-tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    octet_length,
    when,
)

from tallychain.llm.batches import map_arrow_chunks
from tallychain.llm.bpe import sanitize_texts
from tallychain.llm.pretokens import PreTokenizer
from tallychain.llm.tokenizer import ByteBpe
from tallychain.storage.scratch import materialize_large

# Hash table overhead per entry, excluding the key.
_ENTRY_BYTES = 80


def count_tokens(
    docs: DataFrame, tokenizer: ByteBpe, broadcast_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, matching :func:`tallychain.llm.bpe.encode`.

    The most frequent pre-tokens, as many as fit in ``broadcast_bytes``, use a broadcast join. They
    include the hot keys and cover most of any text, so only the long tail is shuffled. The split
    does not change the result.

    A null or empty text counts as 0, and long texts are not truncated. The output has one row per
    ``doc_id``: rows with duplicate ids are summed, and null is treated like any other id.
    """
    texts = sanitize_texts(docs)
    vocabulary = materialize_large(count_subwords(texts, tokenizer))
    n_subwords = col("pieces")
    frequency = col("frequency")
    subtotals = materialize_large(
        _count_pretokens(texts, tokenizer.splitter)
        .join(
            broadcast(_select_most_frequent(vocabulary, broadcast_bytes)),
            "pre_token",
            "left",
        )
        .groupBy(
            "doc_id", when(n_subwords.isNull(), col("pre_token")).alias("pre_token")
        )
        .agg(
            F.sum(frequency).alias("frequency"),
            F.sum(frequency * octet_length("pre_token")).alias("n_bytes"),
            F.sum(frequency * n_subwords).alias("n_tokens"),
        )
    )
    common = subtotals.filter(col("pre_token").isNull()).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    rare = subtotals.join(vocabulary, "pre_token").select(
        "doc_id", "n_bytes", frequency * n_subwords
    )
    return (
        common.union(rare)
        .groupBy("doc_id")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_bytes", "n_tokens")
            )
        )
    )


def count_subwords(texts: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Count ``occurrences`` and subword ``pieces`` per distinct ``pre_token`` of sanitized texts."""
    pretokenizer = tokenizer.splitter

    def count_occurrences(batch: pa.RecordBatch) -> list:
        pre_tokens, _ = pretokenizer.split(batch["text"])
        return [pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())]

    def add_subword_counts(batch: pa.RecordBatch) -> list:
        n_subwords = np.zeros(len(batch), np.int32)
        for word_indices, token_ids in tokenizer.merge(batch["pre_token"]):
            n_subwords[word_indices] = token_ids.shape[1]
        return [*batch.columns, n_subwords]

    schema = "pre_token binary, occurrences long"
    partial_counts = map_arrow_chunks(texts.select("text"), count_occurrences, schema)
    totals = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_arrow_chunks(
        totals, add_subword_counts, f"{schema}, pieces int", sized_by="pre_token"
    )


def _count_pretokens(texts: DataFrame, pretokenizer: PreTokenizer) -> DataFrame:
    """Count pre-token frequencies per text. An empty text yields one row with a null pre-token."""

    def count_batch(batch: pa.RecordBatch) -> list:
        pre_tokens, text_starts = pretokenizer.split(batch["text"])
        lengths = np.diff(text_starts)
        keys = (
            np.repeat(np.arange(len(batch)), lengths) << 32
            | pre_tokens.indices.to_numpy()
        )
        keys = np.append(keys, np.flatnonzero(lengths == 0) << 32)
        keys, counts = np.unique(keys, return_counts=True)
        rows = keys >> 32
        words = pre_tokens.dictionary.take(
            pa.array(keys & 0xFFFFFFFF, mask=lengths[rows] == 0)
        )
        return [batch["doc_id"].take(rows), words, counts]

    return map_arrow_chunks(
        texts, count_batch, "doc_id long, pre_token binary, frequency long"
    )


def _select_most_frequent(vocabulary: DataFrame, max_bytes: int) -> DataFrame:
    """Select the top frequency buckets that fit in ``max_bytes``. There are under 256 buckets."""
    bucket = floor(4 * log2("occurrences"))
    bucket_bytes = F.sum(octet_length("pre_token") + _ENTRY_BYTES)
    (min_bucket,) = (
        vocabulary.groupBy(bucket.alias("grade"))
        .agg(bucket_bytes.alias("size"))
        .withColumn("through", F.sum("size").over(Window.orderBy(desc("grade"))))
        .filter(col("through") <= max_bytes)
        .agg(F.min("grade"))
        .first()
    )
    return vocabulary.filter(bucket >= lit(min_bucket)).select("pre_token", "pieces")
