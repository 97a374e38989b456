"""Test quality rules against SQL and exact arithmetic, and the classifier on held-out labels."""

from __future__ import annotations

import math
import re
import zlib
from fractions import Fraction
from itertools import accumulate, takewhile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from tallychain.llm import queries
from tallychain.llm.crosscheck import QUALITY_COUNTS_SQL
from tallychain.llm.quality_classifier import document_statistics, fit_quality_model
from tallychain.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    filter_documents,
    max_allowed_failures,
)
from tallychain.storage.scratch import materialize
from tests.llm.support import (
    make_documents,
    make_labels,
    query_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def generate_corrupted_text(seed: object) -> str:
    """Generate synthetic text deliberately corrupted with ``#`` symbols."""
    return generate_text(seed, 60).replace(" ", "## ")


def test_quality_counts_handle_edge_cases(spark):
    repeated_passage = generate_text("half", 15)
    rows = [
        (1, None),
        (2, " \n\t"),
        (3, "a a a a"),
        (4, "x y z w x y z\n\n \n \n#é😀|\n#é😀|\n#é😀|\r"),
        (5, f"{repeated_passage} {generate_text('between', 30)} {repeated_passage}"),
        (6, f"{repeated_passage} {generate_text('between', 29)} {repeated_passage}"),
        (7, " ".join(f"{n:06}" for n in range(200_000))),
        (8, " ".join(f"{n:02}" for n in range(49))),
        (8, " ".join(f"{n:02}" for n in range(50))),
        *[(None, generate_text("unnamed", 60))] * 2,
    ]
    docs_df = make_documents(spark, rows)
    labels_df = make_labels(spark, [(5, None), (None, 1), (7, 1), (7, 0)])
    results_df = apply_quality_rules(docs_df, labels_df)
    char_counts = [len("".join((text or "").split())) for _, text in rows]
    assert_same_rows(
        results_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept").collect(),
        [
            (1, 0, 0, 0, 0, 0, True, False),
            (2, 0, 0, 0, 0, 0, True, False),
            (3, 4, 4, 0, 0, 4, True, False),
            (4, 10, 19, 6, 1, 6, True, False),
            (5, 60, char_counts[4], 0, 0, 30, False, True),
            (6, 59, char_counts[5], 0, 0, 30, True, False),
            (7, 200_000, 1_200_000, 0, 0, 0, False, True),
            (8, 49, 98, 0, 0, 0, True, False),
            (8, 50, 100, 0, 0, 0, False, True),
            *[(None, 60, char_counts[-1], 0, 0, 0, False, True)] * 2,
        ],
    )
    filtered_df = filter_documents(docs_df, labels_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "hashpartitioning" not in get_physical_plan(filtered_df)
    )
    assert get_physical_plan(filtered_df).count("regexp_extract_all(") == 3
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(),
        [rows[i] for i in (4, 6, 8, 9, 10)],
    )
    assert (
        apply_quality_rules(make_documents(spark, []), make_labels(spark, [])).collect()
        == []
    )


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials: int) -> int:
        terms = (math.comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        limit = Fraction(20**trials, 100)
        return len(list(takewhile(lambda tail: tail <= limit, accumulate(terms)))) - 1

    sample_sizes = [0, 1, 89, 90, 500, 16_000]
    trials_df = spark.createDataFrame([(size,) for size in sample_sizes], "n long")
    actual_df = trials_df.select("n", max_allowed_failures(col("n"), 0.05, 0.01))
    assert collect_sorted_rows(actual_df) == [
        (size, compute_exact_bound(size)) for size in sample_sizes
    ]


def test_each_stratum_uses_only_thresholds_supported_by_its_labels(cluster):
    """A 5% risk bound needs 86 good documents when corrected for four strata, 59 uncorrected."""
    counts_by_lang = {
        None: (86, 0),
        "few": (85, 0),
        "tables": (190, 10),
        "plain": (199, 1),
    }
    rows, labels = [], []
    for lang, (num_plain, num_good_with_symbols) in counts_by_lang.items():
        for i in range(num_plain + num_good_with_symbols + 30):
            text = (
                generate_text(len(rows), 60)
                if i < num_plain
                else generate_corrupted_text(len(rows))
            )
            labels.append((len(rows), int(i < num_plain + num_good_with_symbols)))
            rows.append((len(rows), text, lang))
    input_dfs = make_documents(cluster, rows), make_labels(cluster, labels)
    results_df = apply_quality_rules(*input_dfs)
    assert collect_sorted_rows(
        filter_documents(*input_dfs), "doc_id"
    ) == collect_sorted_rows(results_df.where("kept"), "doc_id")
    rejected_rows = collect_sorted_rows(
        results_df.where("NOT kept"), "doc_id", "failed_rules"
    )
    calibrated_strata_rows = [row for row in rows if row[2] in (None, "plain")]
    assert rejected_rows == [
        (doc_id, ["symbols"])
        for doc_id, text, _ in calibrated_strata_rows
        if "#" in text
    ]


def test_rules_match_reference_sql_on_sample_corpus(spark, sample):
    columns, expected = query_documents(sample, QUALITY_COUNTS_SQL)
    results_df = queries.quality_verdicts(spark, str(sample))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(results_df))
    assert_same_rows(results_df.select(columns).collect(), expected)


def test_rules_generalize_to_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    results_df = apply_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    held_out_df = results_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_classifier_learns_nonlinear_decision_boundary(cluster):
    word_counts = [int(5 * 1.012**doc_id) for doc_id in range(480)]
    docs_df = make_documents(
        cluster,
        [
            (doc_id, generate_text(doc_id, num_words))
            for doc_id, num_words in enumerate(word_counts)
        ],
    )
    labels = [
        (doc_id, int(30 <= num_words < 250))
        for doc_id, num_words in enumerate(word_counts)
    ]
    features_df = materialize(document_statistics(docs_df))
    model = fit_quality_model(
        features_df, make_labels(cluster, [row for row in labels if row[0] % 4])
    )
    scores = dict(model.score(features_df).collect())
    assert (
        sum((scores[doc_id] >= 0.5) == label for doc_id, label in labels[::4])
        >= 0.93 * 120
    )
    assert all(list(points) == sorted(points) for points in model.curve)


def test_classifier_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 100_000)),
        (4, "same"),
        (4, "same"),
        (None, "x"),
    ]
    features_df = materialize(document_statistics(make_documents(spark, rows)))
    fallback_model = fit_quality_model(
        features_df, make_labels(spark, [(1, None), (None, 1), (2, 7)])
    )
    assert (
        collect_sorted_rows(fallback_model.score(features_df), "score") == [(0.5,)] * 6
    )

    model = fit_quality_model(
        features_df, make_labels(spark, [(1, 0), (3, 1), (4, 1), (4, 0)])
    )
    scores = collect_sorted_rows(model.score(features_df))
    assert len(scores) == 6 and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]

    empty_df = materialize(document_statistics(make_documents(spark, [])))
    assert (
        fit_quality_model(empty_df, make_labels(spark, [])).score(empty_df).collect()
        == []
    )


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    true_labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    predictions = {
        row.doc_id: row for row in queries.quality_scores(spark, str(sample)).collect()
    }
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    } == held_out_ids
    assert sum(
        predictions[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids
    ) >= 0.95 * len(held_out_ids)

    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in true_labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(true_labels), "quality": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(sample / "documents.parquet"), tmp_path / "documents.parquet"
    )
    for row in queries.quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(predictions[row.doc_id].score, abs=1e-6)
