"""Queries that run the operators with production settings, given a session and a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and
``conversations``. Where an operator's output is as large as the corpus, the query returns digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from tallychain.llm import bpe
from tallychain.llm.chat_layouts import turns_from_rows
from tallychain.llm.chat_template import format_chats
from tallychain.llm.license_scan import build_license_report
from tallychain.llm.mixing import plan_mix
from tallychain.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tallychain.llm.permutation_index import PermutationIndex
from tallychain.llm.quality_classifier import document_statistics, fit_quality_model
from tallychain.llm.quality_rules import apply_quality_rules
from tallychain.llm.substring_dedup import remove_duplicate_substrings
from tallychain.llm.token_counts import count_tokens
from tallychain.llm.tokenizer import load_tokenizer
from tallychain.storage.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the removal of 50-byte substrings shared with a document that has a smaller id."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license phrases and notices in each document."""
    return build_license_report(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 20% from training."""
    statistics = materialize(
        document_statistics(read_table(spark, sf_dir, "documents"))
    )
    model = fit_quality_model(
        statistics, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out().alias("held_out")
    return model.score(statistics).select("doc_id", held_out, "score", predicted)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), load_tokenizer(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their five-word shingles."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(percent=85)
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, sf_dir, "documents"), load_tokenizer(TOKENIZER_FILE)
    )
    return with_token_digests(encoded).drop("packed_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests to the result of :func:`bpe.round_trip` and drop the decoded text."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans used to compute the loss."""
    return format_chats(turns_from_rows(read_table(spark, sf_dir, "conversations")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    results = apply_quality_rules(docs, labels)
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    return plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).shares()
