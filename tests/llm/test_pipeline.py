"""Integration tests for the corpus pipeline, using synthetic cases and the sample corpus."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from tallychain.storage.scratch import materialize
from tests.llm.support import make_documents, make_labels, generate_text, split_words
from tests.support import collect_sorted_rows


def decode_packed_ids(tokenizer, row) -> str:
    return tokenizer.decode(
        np.frombuffer(row.packed_ids, "<u4").tolist(), skip_special_tokens=False
    )


def test_each_stage_produces_expected_output(spark, tmp_path, library):
    original_text = generate_text("original", 300)
    shared_passage = generate_text("passage", 60)
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(10, 30)}
    rows = [
        (1, original_text, "en", "a"),
        (1, original_text, "en", "a"),
        (2, original_text, "en", "b"),
        (3, original_text + " and more", None, None),
        (4, f"{generate_text(4, 60)} ā{shared_passage}é", "fr", "a"),
        (5, f"{generate_text(5, 60)} ȁ{shared_passage}è", "fr", "a"),
        (6, "too short", "en", "a"),
        (7, None, None, None),
        (None, generate_text("unnamed", 80), "en", "a"),
        *((doc_id, text, "en", "b") for doc_id, text in clean_texts.items()),
    ]
    make_labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = make_documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == make_documents(spark, []).dtypes[:5]
        stage_outputs.append(collect_sorted_rows(docs_df, "doc_id", "text"))
    filtered, doc_deduped, passage_deduped, mixed = stage_outputs

    assert [doc_id for doc_id, _ in filtered] == [None, 1, 1, 2, 3, 4, 5, *clean_texts]
    assert [doc_id for doc_id, _ in doc_deduped] == [1, 4, 5, *clean_texts]
    assert dict(passage_deduped) == dict(doc_deduped) | {5: f"{generate_text(5, 60)} "}
    source_a_word_count = sum(
        len(split_words(text)) for doc_id, text in mixed if doc_id < 10
    )
    assert set(mixed) < set(passage_deduped) and source_a_word_count == 3 * 480
    token_rows = corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)).collect()
    assert (
        sorted((row.doc_id, decode_packed_ids(library, row)) for row in token_rows)
        == mixed
    )


def test_downstream_stages_handle_unfiltered_edge_cases(spark):
    long_text = generate_text("long", 50_000)
    docs_df = make_documents(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (2, None),
            (3, ""),
            (None, long_text),
            (4, "x"),
        ],
    )
    counts = [
        stage(spark, docs_df, "").count() for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert counts == [4, 6, 2, 6]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_corpus_end_to_end(spark, sample, library):
    rows = corpus_pipeline.run(spark, str(sample)).collect()
    texts = {row.doc_id: decode_packed_ids(library, row) for row in rows}
    assert len(rows) > len(texts) > 400
    lines = [line for text in texts.values() for line in {*text.split("\n")}]
    long_lines = [line for line in lines if len(line) > 120]
    assert len(long_lines) == len(set(long_lines))
