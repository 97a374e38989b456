"""Convert raw documents to training tokens: filter, deduplicate, mix sources and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All but
the last return ``COLUMNS`` and drop any other columns. Empty input produces empty output, null text
is treated as an empty string, and long texts are not truncated.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallychain.llm import bpe
from tallychain.llm.documents import doc_id, deduplicate_by_id, version
from tallychain.llm.mixing import plan_mix
from tallychain.llm.near_dedup import near_duplicate_groups
from tallychain.llm.quality_rules import filter_documents
from tallychain.llm.queries import (
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
    with_token_digests,
)
from tallychain.llm.substring_dedup import remove_duplicate_substrings
from tallychain.llm.tokenizer import load_tokenizer
from tallychain.session import create_session
from tallychain.storage.scratch import IterationCheckpoint

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return rows that pass the quality rules. Rows are evaluated independently, regardless of id."""
    return filter_documents(docs.select(*COLUMNS), read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each group.

    Near-duplicates share 80% of their five-word shingles. Rows are also deduplicated by id, and
    rows without an id are dropped.
    """
    duplicates_df = near_duplicate_groups(docs).filter(~col("kept"))
    versioned_df = docs.select(doc_id(), *COLUMNS[1:], version())
    return deduplicate_by_id(
        versioned_df.join(duplicates_df, "doc_id", "left_anti"), *COLUMNS[2:]
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower id.

    All rows are retained, multi-byte characters are never split, and ``n_chars`` is recomputed.
    """
    deduped_df = remove_duplicate_substrings(
        docs, min_bytes=50, whole_characters=True, carry=["lang", "source"]
    )
    text = col("kept").cast("string")
    return deduped_df.withColumns(
        {"text": text, "n_chars": length(text).cast("long")}
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and mix documents by source weight, including each document up to three times.

    Duplicate ids count as one document. Rows without an id or without words are excluded.
    """
    docs = docs.select(*COLUMNS)
    return plan_mix(docs, SOURCE_WEIGHTS).draw(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token ids, with digests of the ids and the decoded text."""
    return with_token_digests(bpe.round_trip(docs, load_tokenizer(TOKENIZER_FILE)))


STAGES = [
    ("quality_rules", drop_junk),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.save_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    arguments = parser.parse_args()
    run(create_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
